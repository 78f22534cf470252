  SELECT *, CASE WHEN pricing_rule IN (1, 4) THEN 'DECREASE' WHEN pricing_rule IN (2, 3) THEN 'INCREASE' ELSE 'HOLD' END AS pricing_action, CASE pricing_rule WHEN 1 THEN -10.0 WHEN 2 THEN 5.0 WHEN 3 THEN 3.0 WHEN 4 THEN -7.0 ELSE 0.0 END AS change_pct,
         (round_even((current_price * (1.0 + (CASE pricing_rule WHEN 1 THEN -10.0 WHEN 2 THEN 5.0 WHEN 3 THEN 3.0 WHEN 4 THEN -7.0 ELSE 0.0 END) / 100.0)) * 100.0, 0) / 100.0 + 0.0) AS suggested_price
  FROM d4
