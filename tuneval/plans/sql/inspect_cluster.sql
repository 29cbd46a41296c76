WITH eff AS (SELECT run_id, row_id, metric, arg_max(score, attempt) AS score FROM metric_scores WHERE score IS NOT NULL GROUP BY run_id, row_id, metric), cases AS (SELECT DISTINCT run_id, row_id FROM generations), rc AS (SELECT c.run_id, c.row_id, coalesce(r.score, 0.0) AS relevancy, coalesce(k.score, 0.0) AS correctness, r.score IS NULL AS relevancy_missing, k.score IS NULL AS correctness_missing FROM cases c LEFT JOIN eff r ON r.run_id = c.run_id AND r.row_id = c.row_id AND r.metric = 'AnswerRelevancyMetric' LEFT JOIN eff k ON k.run_id = c.run_id AND k.row_id = c.row_id AND k.metric = 'Correctness'), tri AS (SELECT rc.*, CASE WHEN relevancy >= t AND correctness >= t THEN 'A' WHEN relevancy >= t THEN 'B' ELSE 'C' END AS cluster FROM rc JOIN (SELECT run_id, coalesce(threshold, 0.7) AS t FROM runs WHERE kind = 'tuned') USING (run_id)), chosen AS (SELECT run_id, row_id, generated_answer, new_tokens FROM (SELECT *, row_number() OVER (PARTITION BY run_id, row_id ORDER BY finished_at DESC, generated_answer) AS rn FROM generations WHERE generated_answer IS NOT NULL) WHERE rn = 1), qa AS (SELECT DISTINCT row_id, question, answer, context, category FROM qa_rows),
pick AS (SELECT *, CAST(row_number() OVER (PARTITION BY run_id ORDER BY row_id) AS INTEGER) AS rank FROM tri WHERE cluster = 'B')
SELECT p.run_id, p.rank, p.row_id, q.question, q.answer AS expected_answer, ch.generated_answer AS finetuned_answer, p.relevancy, p.correctness
FROM pick p LEFT JOIN chosen ch USING (run_id, row_id) LEFT JOIN qa q USING (row_id) WHERE p.rank <= 3
