SELECT qs.question_id, min(words.product) AS p FROM qs JOIN words ON contains(qs.t, words.term) GROUP BY qs.question_id
