  SELECT product,
    avg(mean) FILTER (WHERE day IN ('Saturday', 'Sunday')) AS we,
    avg(mean) FILTER (WHERE day NOT IN ('Saturday', 'Sunday')) AS wd,
    first(day ORDER BY mean DESC, day) AS best_day,
    first(day ORDER BY mean, day) AS worst_day
  FROM dm GROUP BY product
