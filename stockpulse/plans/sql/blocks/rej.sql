  SELECT scenario_id, kind,
    CASE WHEN kind NOT IN ('price', 'promotion', 'stock_days', 'stock_units', 'competitor', 'campaign',
                           'store_price', 'store_promotion', 'store_campaign') THEN 'kind'
         WHEN kind = 'price' AND NOT coalesce(new_price > 0, false) THEN 'new_price'
         WHEN kind IN ('promotion', 'store_promotion') AND NOT coalesce(discount_pct >= 0 AND discount_pct <= 50, false) THEN 'discount_pct'
         WHEN kind IN ('promotion', 'store_promotion') AND NOT coalesce(duration_days >= 1 AND duration_days <= 30, false) THEN 'duration_days'
         WHEN kind = 'stock_days' AND NOT coalesce(target_days > 0, false) THEN 'target_days'
         WHEN kind = 'stock_units' AND NOT coalesce(target_units >= 0, false) THEN 'target_units'
         WHEN kind = 'competitor' AND competitor_drop_pct IS NULL THEN 'competitor_drop_pct'
         WHEN kind IN ('campaign', 'store_campaign') AND ad_spend IS NULL THEN 'ad_spend'
         WHEN kind IN ('campaign', 'store_campaign') AND lift_pct IS NULL THEN 'lift_pct'
         WHEN kind = 'store_price' AND price_change_pct IS NULL THEN 'price_change_pct'
         WHEN kind LIKE 'store\_%' ESCAPE '\' AND NOT coalesce(segment IN ('HIGH_RISK', 'MEDIUM_RISK', 'OPPORTUNITY', 'STABLE', 'ALL'), false) THEN 'segment'
    END AS reason
  FROM what_if_scenarios
