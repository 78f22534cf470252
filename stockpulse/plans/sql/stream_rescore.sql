-- uses: ev cls led open sums bal bal2 days latest_quote market
WITH daily0 AS (
  SELECT product_name, sale_date,
         CAST(coalesce(units_sold, 0) AS BIGINT) AS sales,
         CAST(coalesce(inventory_level, 0) AS BIGINT) AS inventory,
         CAST(coalesce(price, 0.0) AS DOUBLE) AS price
  FROM (SELECT *, row_number() OVER (PARTITION BY product_name, sale_date ORDER BY row_seq) AS k
        FROM store_history WHERE product_name IS NOT NULL AND sale_date IS NOT NULL) t
  WHERE k = 1),
daily AS (
  SELECT coalesce(d.product_name, x.product_name) AS product_name, coalesce(d.sale_date, x.day) AS sale_date,
         CAST(coalesce(d.sales, 0) + coalesce(x.sold, 0) AS BIGINT) AS sales,
         CAST(coalesce(x.closing, d.inventory) AS BIGINT) AS inventory,
         CASE WHEN d.product_name IS NOT NULL THEN d.price ELSE m.price END AS price
  FROM daily0 d FULL OUTER JOIN days x ON d.product_name = x.product_name AND d.sale_date = x.day
  LEFT JOIN product_master m ON x.product_name = m.product_name),
h AS (
  SELECT d.product_name AS product, m.category, d.sale_date AS date, d.sales, d.inventory, d.price, e.expiry_date,
         d.sales / CAST(CASE WHEN d.inventory = 0 THEN 1 ELSE d.inventory END AS DOUBLE) AS sales_velocity
  FROM daily d JOIN product_master m ON d.product_name = m.product_name
  LEFT JOIN (SELECT product_name, min(expiry_date) AS expiry_date FROM stock_batches GROUP BY product_name) e
    ON d.product_name = e.product_name),
r AS (
  SELECT *, row_number() OVER (PARTITION BY product ORDER BY date DESC) AS rn,
         count(*) OVER (PARTITION BY product) AS n
  FROM h),
agg AS (
  SELECT product,
    max(category) AS category,
    max(CASE WHEN rn = 1 THEN date END) AS last_date,
    max(CASE WHEN rn = 1 THEN price END) AS current_price,
    max(CASE WHEN rn = 1 THEN inventory END) AS current_inventory,
    max(CASE WHEN rn = 1 THEN sales END) AS last_day_sales,
    min(expiry_date) AS expiry_date,
    CAST(max(n) AS BIGINT) AS n,
    CAST(sum(sales) AS HUGEINT) AS s_all,
    CAST(sum(sales * sales) AS HUGEINT) AS ss_all,
    CAST(sum(CASE WHEN rn <= 7 THEN sales END) AS DOUBLE) / count(CASE WHEN rn <= 7 THEN 1 END) AS avg7,
    CAST(count(CASE WHEN rn <= 14 THEN 1 END) AS BIGINT) AS n14,
    CAST(sum(CASE WHEN rn <= 14 THEN sales END) AS HUGEINT) AS s14,
    CAST(sum(CASE WHEN rn <= 14 THEN rn * sales END) AS HUGEINT) AS w14,
    stddev_pop(CASE WHEN rn <= 7 THEN price END) AS psd7,
    avg(CASE WHEN rn <= 7 THEN price END) AS pm7,
    CAST(count(CASE WHEN rn <= 30 THEN 1 END) AS BIGINT) AS n30,
    CAST(sum(CASE WHEN rn <= 30 THEN sales END) AS HUGEINT) AS s30,
    CAST(sum(CASE WHEN rn <= 30 THEN sales * sales END) AS HUGEINT) AS ss30,
    CAST(sum(CASE WHEN rn <= 30 THEN inventory END) AS HUGEINT) AS i30,
    stddev_samp(CASE WHEN rn <= 30 THEN price END) AS psd30,
    avg(CASE WHEN rn <= 30 THEN price END) AS pm30,
    CAST(sum(CASE WHEN rn <= 7 THEN sales END) AS DOUBLE) AS new7,
    CAST(sum(CASE WHEN rn > 7 AND rn <= 14 THEN sales END) AS DOUBLE) AS blk7,
    CAST(sum(CASE WHEN rn > n - 7 THEN sales END) AS DOUBLE) AS tail7,
    CAST(sum(CASE WHEN rn <= 30 THEN sales END) AS DOUBLE) AS new30,
    CAST(sum(CASE WHEN rn > 30 AND rn <= 60 THEN sales END) AS DOUBLE) AS blk30,
    CAST(sum(CASE WHEN rn > n - 30 THEN sales END) AS DOUBLE) AS tail30
  FROM r GROUP BY product),
f0 AS (
  SELECT *,
    CASE WHEN n14 < 7 OR CAST(s14 AS DOUBLE) / n14 <= 0 THEN 0.0
         ELSE (CAST(6 * ((n14 + 1) * s14 - 2 * w14) AS DOUBLE) / CAST(n14 * (n14 * n14 - 1) AS DOUBLE))
              / greatest(CAST(s14 AS DOUBLE) / n14, 1.0) * 100 END AS trend,
    CASE WHEN n > 1 THEN sqrt(CAST(n * ss_all - s_all * s_all AS DOUBLE) / CAST(n * (n - 1) AS DOUBLE)) END AS sd_all,
    CAST(s_all AS DOUBLE) / n AS mean_all,
    CAST(s30 AS DOUBLE) / n30 AS mu30,
    CASE WHEN n30 > 1 THEN sqrt(CAST(n30 * ss30 - s30 * s30 AS DOUBLE) / CAST(n30 * (n30 - 1) AS DOUBLE)) END AS sd30,
    CAST(i30 AS DOUBLE) / n30 AS inv30
  FROM agg),
f AS (
  SELECT *,
    CASE WHEN sd_all > 0 AND mean_all > 0 THEN sd_all / mean_all ELSE 0.0 END AS cv,
    CASE WHEN pm7 <> 0 THEN psd7 / pm7 END AS price_volatility,
    CASE WHEN mu30 = 0 THEN 0.0 WHEN n30 = 1 AND mu30 > 0 THEN 1.0
         ELSE least(1.0, greatest(0.0, 0.5 - 0.2 * (inv30 - mu30) / (sd30 + 0.000001))) END AS stockout,
    CASE WHEN mu30 <= 0 THEN 0.0 ELSE sd30 / mu30 END AS volatility30,
    CASE WHEN mu30 <= 0 THEN 999.0 ELSE current_inventory / mu30 END AS days30,
    CASE WHEN pm30 <= 0 THEN 1.0 ELSE 1.0 - psd30 / pm30 END AS price_stability,
    CASE WHEN n < 7 OR (CASE WHEN n >= 14 THEN blk7 ELSE tail7 END) / 7.0 = 0 THEN 0.0
         ELSE (new7 / 7.0 - (CASE WHEN n >= 14 THEN blk7 ELSE tail7 END) / 7.0)
              / ((CASE WHEN n >= 14 THEN blk7 ELSE tail7 END) / 7.0) * 100 END AS trend_7d,
    CASE WHEN n < 30 OR (CASE WHEN n >= 60 THEN blk30 ELSE tail30 END) / 30.0 = 0 THEN 0.0
         ELSE (new30 / 30.0 - (CASE WHEN n >= 60 THEN blk30 ELSE tail30 END) / 30.0)
              / ((CASE WHEN n >= 60 THEN blk30 ELSE tail30 END) / 30.0) * 100 END AS trend_30d
  FROM f0),
d0 AS (
  SELECT *,
    CAST(expiry_date - DATE '2025-07-01' AS INTEGER) AS days_to_expiry,
    CASE WHEN (expiry_date - DATE '2025-07-01') <= 1 THEN 'CRITICAL' WHEN (expiry_date - DATE '2025-07-01') <= 3 THEN 'HIGH' WHEN (expiry_date - DATE '2025-07-01') <= 7 THEN 'MEDIUM' ELSE 'NONE' END AS expiry_risk,
    (round_even((avg7) * 10.0, 0) / 10.0 + 0.0) AS avg_daily_sales,
    (round_even((trend) * 10.0, 0) / 10.0 + 0.0) AS demand_trend_pct,
    greatest(0.1, 1.0 - least(cv, 0.5)) AS conf
  FROM f),
d1 AS (
  SELECT *, CASE WHEN avg_daily_sales > 0 THEN current_inventory / avg_daily_sales ELSE 999.0 END AS days_raw FROM d0),
d2 AS (
  SELECT *, (round_even((days_raw) * 10.0, 0) / 10.0 + 0.0) AS days_of_stock,
    CASE WHEN expiry_risk = 'CRITICAL' THEN 1
         WHEN days_raw > 21 AND demand_trend_pct < -5 THEN 2
         WHEN days_raw > 14 AND demand_trend_pct < 0 THEN 3
         WHEN days_raw < 3 AND demand_trend_pct > 10 THEN 4
         WHEN days_raw < 7 AND demand_trend_pct > 5 THEN 5 ELSE 6 END AS risk_rule
  FROM d1),
d3 AS (
  SELECT *, CASE WHEN risk_rule <= 2 THEN 'HIGH_RISK' WHEN risk_rule = 3 THEN 'MEDIUM_RISK'
                 WHEN risk_rule <= 5 THEN 'OPPORTUNITY' ELSE 'STABLE' END AS risk_level,
         CASE WHEN conf > 0.7 THEN 'HIGH' WHEN conf > 0.4 THEN 'MEDIUM' ELSE 'LOW' END AS confidence_tier
  FROM d2),
d4 AS (SELECT *, CASE WHEN risk_level = 'HIGH_RISK' AND days_of_stock > 21 THEN 1 WHEN risk_level = 'OPPORTUNITY' AND demand_trend_pct > 15 THEN 2 WHEN demand_trend_pct > 10 AND days_of_stock < 10 THEN 3 WHEN demand_trend_pct < -10 AND days_of_stock > 14 THEN 4 WHEN abs(demand_trend_pct) < 5 AND days_of_stock > 7 AND days_of_stock < 14 THEN 5 WHEN price_volatility > 0.15 THEN 6 ELSE 7 END AS pricing_rule FROM d3),
dec AS (
  SELECT *, CASE WHEN pricing_rule IN (1, 4) THEN 'DECREASE' WHEN pricing_rule IN (2, 3) THEN 'INCREASE' ELSE 'HOLD' END AS pricing_action, CASE pricing_rule WHEN 1 THEN -10.0 WHEN 2 THEN 5.0 WHEN 3 THEN 3.0 WHEN 4 THEN -7.0 ELSE 0.0 END AS change_pct,
         (round_even((current_price * (1.0 + (CASE pricing_rule WHEN 1 THEN -10.0 WHEN 2 THEN 5.0 WHEN 3 THEN 3.0 WHEN 4 THEN -7.0 ELSE 0.0 END) / 100.0)) * 100.0, 0) / 100.0 + 0.0) AS suggested_price
  FROM d4),
mp AS (
  SELECT f.product, coalesce(m.competitor_count, 0) AS competitor_count, m.market,
         (f.current_price - m.market) / m.market * 100 AS gap
  FROM f LEFT JOIN market m ON f.product = m.product_name),
mpos AS (
  SELECT product, CAST(competitor_count AS BIGINT) AS competitor_count, (round_even((market) * 100.0, 0) / 100.0 + 0.0) AS avg_market_price,
         (round_even((gap) * 10.0, 0) / 10.0 + 0.0) AS price_gap_pct,
         CASE WHEN market IS NULL THEN NULL WHEN gap > 10 THEN 'Premium / Overpriced'
              WHEN gap < -10 THEN 'Budget / Underpriced' ELSE 'Market Aligned' END AS market_position
  FROM mp),
dm AS (
  SELECT product, dayname(date) AS day, avg(sales) AS mean FROM h GROUP BY product, dayname(date)),
sides AS (
  SELECT product,
    avg(mean) FILTER (WHERE day IN ('Saturday', 'Sunday')) AS we,
    avg(mean) FILTER (WHERE day NOT IN ('Saturday', 'Sunday')) AS wd,
    first(day ORDER BY mean DESC, day) AS best_day,
    first(day ORDER BY mean, day) AS worst_day
  FROM dm GROUP BY product),
seas AS (
  SELECT product, best_day, worst_day,
    CASE WHEN we IS NULL THEN NULL WHEN wd IS NULL OR wd = 0 THEN 0.0 ELSE (round_even(((we - wd) / wd * 100) * 10.0, 0) / 10.0 + 0.0) END AS weekend_lift_pct,
    CASE WHEN we > wd * 1.2 THEN 'Weekend Peak' WHEN we < wd * 0.8 THEN 'Weekday Peak' ELSE 'Consistent Daily' END AS pattern
  FROM sides),
summ AS (
  SELECT dec.product, dec.current_price, dec.current_inventory, dec.days_of_stock, dec.demand_trend_pct,
         dec.confidence_tier, dec.expiry_risk, dec.risk_level, CAST(dec.risk_rule AS INTEGER) AS risk_rule,
         dec.pricing_action, CAST(dec.pricing_rule AS INTEGER) AS pricing_rule, dec.suggested_price,
         mpos.market_position,
         CASE WHEN dec.demand_trend_pct > 5 THEN 'rising' WHEN dec.demand_trend_pct < -5 THEN 'falling' ELSE 'stable' END AS trend_band,
         dec.expiry_risk <> 'NONE' AS alert,
         dec.avg_daily_sales, dec.days_to_expiry, dec.category, seas.pattern
  FROM dec LEFT JOIN mpos ON dec.product = mpos.product LEFT JOIN seas ON dec.product = seas.product)
SELECT product, risk_level, days_of_stock, demand_trend_pct, pricing_action, suggested_price, expiry_risk
FROM summ WHERE product IN (SELECT product_name FROM led)
