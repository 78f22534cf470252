-- uses: daily h r agg f0 f d0 d1 d2 d3 d4 dec
WITH sc0 AS (
  SELECT *,
    (CASE CASE WHEN (expiry_date - last_date) <= 1 THEN 'CRITICAL' WHEN (expiry_date - last_date) <= 3 THEN 'HIGH' WHEN (expiry_date - last_date) <= 7 THEN 'MEDIUM' ELSE 'NONE' END WHEN 'CRITICAL' THEN 100 WHEN 'HIGH' THEN 50 WHEN 'MEDIUM' THEN 20 ELSE 0 END)
    + (CASE WHEN trend_7d < -10 THEN 30 ELSE 0 END) + (CASE WHEN days30 > 25 THEN 25 ELSE 0 END)
    + (CASE WHEN stockout > 0.3 THEN 20 ELSE 0 END) + (CASE WHEN volatility30 > 0.4 THEN 15 ELSE 0 END) AS risk_score,
    (CASE WHEN trend_7d > 15 THEN 30 ELSE 0 END) + (CASE WHEN days30 < 7 THEN 25 ELSE 0 END)
    + (CASE WHEN demand_trend_pct > 10 THEN 20 ELSE 0 END)
    + (CASE WHEN volatility30 < 0.2 AND trend_7d > 5 THEN 15 ELSE 0 END) AS opportunity_score
  FROM dec),
sc AS (
  SELECT *,
    CASE WHEN risk_score >= 60 AND opportunity_score < 30 THEN 'HIGH_RISK'
         WHEN opportunity_score >= 60 AND risk_score < 30 THEN 'OPPORTUNITY'
         WHEN risk_score > opportunity_score THEN 'MEDIUM_RISK' ELSE 'STABLE' END AS score_category,
    CASE WHEN risk_score >= 60 AND opportunity_score < 30 THEN 1
         WHEN opportunity_score >= 60 AND risk_score < 30 THEN 1
         WHEN risk_score > opportunity_score THEN 2 WHEN opportunity_score > risk_score THEN 2 ELSE 3 END AS priority
  FROM sc0)
SELECT product, risk_level, CAST(priority AS INTEGER) AS priority, days_of_stock,
       CASE WHEN pr IN (1, 4) THEN 'DECREASE' WHEN pr IN (2, 3) THEN 'INCREASE' ELSE 'HOLD' END AS pricing_action, CAST(pr AS INTEGER) AS pricing_rule,
       (round_even((current_price * (1.0 + (CASE pr WHEN 1 THEN -10.0 WHEN 2 THEN 5.0 WHEN 3 THEN 3.0 WHEN 4 THEN -7.0 ELSE 0.0 END) / 100.0)) * 100.0, 0) / 100.0 + 0.0) AS suggested_price
FROM (SELECT product, score_category AS risk_level, priority, (round_even((days30) * 10.0, 0) / 10.0 + 0.0) AS days_of_stock, current_price,
             CASE WHEN score_category = 'HIGH_RISK' AND (round_even((days30) * 10.0, 0) / 10.0 + 0.0) > 21 THEN 1 WHEN score_category = 'OPPORTUNITY' AND demand_trend_pct > 15 THEN 2 WHEN demand_trend_pct > 10 AND (round_even((days30) * 10.0, 0) / 10.0 + 0.0) < 10 THEN 3 WHEN demand_trend_pct < -10 AND (round_even((days30) * 10.0, 0) / 10.0 + 0.0) > 14 THEN 4 WHEN abs(demand_trend_pct) < 5 AND (round_even((days30) * 10.0, 0) / 10.0 + 0.0) > 7 AND (round_even((days30) * 10.0, 0) / 10.0 + 0.0) < 14 THEN 5 WHEN price_volatility > 0.15 THEN 6 ELSE 7 END AS pr
      FROM sc) t
