  SELECT product, CAST(competitor_count AS BIGINT) AS competitor_count, (round_even((market) * 100.0, 0) / 100.0 + 0.0) AS avg_market_price,
         (round_even((gap) * 10.0, 0) / 10.0 + 0.0) AS price_gap_pct,
         CASE WHEN market IS NULL THEN NULL WHEN gap > 10 THEN 'Premium / Overpriced'
              WHEN gap < -10 THEN 'Budget / Underpriced' ELSE 'Market Aligned' END AS market_position
  FROM mp
