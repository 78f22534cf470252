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
  FROM r GROUP BY product
