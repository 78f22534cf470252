-- uses: daily h r agg f0 f
SELECT product, current_inventory, CAST(max(cum) AS BIGINT) AS forecast_units,
       CAST(min(i) FILTER (WHERE cum > current_inventory) AS INTEGER) AS days_until_stockout,
       CAST(greatest(0, max(cum) - current_inventory) AS BIGINT) AS shortfall_units
FROM (SELECT product, current_inventory, i,
             sum(CAST(greatest(1, trunc(avg7 * (1.0 + (trend / 100.0) * i / 7.0))) AS BIGINT))
               OVER (PARTITION BY product ORDER BY i) AS cum
      FROM f CROSS JOIN range(1, 31) AS r(i)) x
GROUP BY product, current_inventory
