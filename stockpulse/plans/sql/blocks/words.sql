  SELECT w AS term, min(product) AS product FROM (
    SELECT product, unnest(regexp_split_to_array(lower(product), '\s+')) AS w FROM cat) x
  WHERE length(w) > 3 GROUP BY w
