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
SELECT product, CAST(risk_score AS INTEGER) AS risk_score, CAST(opportunity_score AS INTEGER) AS opportunity_score,
       score_category AS category, CAST(priority AS INTEGER) AS priority,
       CASE WHEN trend_7d > 5 THEN 'up' WHEN trend_7d < -5 THEN 'down' ELSE 'flat' END AS direction,
       CASE WHEN days30 <= 3 THEN 'IMMINENT' WHEN days30 <= 7 THEN 'SOON' ELSE 'SAFE' END AS stockout_status
FROM sc
