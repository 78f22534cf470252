SELECT qs.question_id, min(cat.product) AS p FROM qs JOIN cat ON contains(qs.t, lower(cat.product)) GROUP BY qs.question_id
