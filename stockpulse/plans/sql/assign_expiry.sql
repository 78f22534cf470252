WITH rule AS (
  SELECT c.cat, arg_min(r.shelf_life_days, r.priority) AS days
  FROM (SELECT DISTINCT upper(coalesce(category, '')) AS cat FROM store_history) c
  JOIN shelf_life_rules r ON contains(c.cat, r.category_contains)
  GROUP BY c.cat),
expiry AS (
  SELECT s.row_seq, s.sale_date + CAST(rule.days AS INTEGER) AS expiry_date
  FROM store_history s LEFT JOIN rule ON upper(coalesce(s.category, '')) = rule.cat
  WHERE s.sale_date IS NOT NULL)
SELECT row_seq, expiry_date FROM expiry
