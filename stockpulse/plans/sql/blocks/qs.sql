  SELECT question_id, lower(text) AS t FROM (
    SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY question_id) AS k FROM shopper_questions) x WHERE k = 1
