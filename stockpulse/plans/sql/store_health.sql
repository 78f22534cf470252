-- uses: daily h r agg f0 f d0 d1 d2 d3 d4 dec latest_quote market mp mpos dm sides seas summ
SELECT total_products, high_risk, opportunities, total_products - high_risk - opportunities AS healthy,
       price_rises, price_cuts, weekend_peaks,
       CASE WHEN high_risk > opportunities THEN 'warning' WHEN opportunities > high_risk THEN 'positive' ELSE 'neutral' END AS headline
FROM (SELECT count(*) AS total_products,
             count(*) FILTER (WHERE risk_level = 'HIGH_RISK') AS high_risk,
             count(*) FILTER (WHERE risk_level = 'OPPORTUNITY') AS opportunities,
             count(*) FILTER (WHERE pricing_action = 'INCREASE') AS price_rises,
             count(*) FILTER (WHERE pricing_action = 'DECREASE') AS price_cuts,
             count(*) FILTER (WHERE pattern = 'Weekend Peak') AS weekend_peaks
      FROM summ) t
