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
  FROM f0
