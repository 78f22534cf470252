  SELECT ok.scenario_id, ok.kind, ok.segment, ok.price_change_pct, ok.discount_pct, ok.duration_days, ok.ad_spend,
         ok.lift_pct, dec.current_price AS p, dec.avg7 AS q
  FROM ok JOIN dec ON ok.segment = 'ALL' OR ok.segment = dec.risk_level
