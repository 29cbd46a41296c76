WITH eff AS (SELECT run_id, row_id, metric, arg_max(score, attempt) AS score FROM metric_scores WHERE score IS NOT NULL GROUP BY run_id, row_id, metric), cases AS (SELECT DISTINCT run_id, row_id FROM generations), rc AS (SELECT c.run_id, c.row_id, coalesce(r.score, 0.0) AS relevancy, coalesce(k.score, 0.0) AS correctness, r.score IS NULL AS relevancy_missing, k.score IS NULL AS correctness_missing FROM cases c LEFT JOIN eff r ON r.run_id = c.run_id AND r.row_id = c.row_id AND r.metric = 'AnswerRelevancyMetric' LEFT JOIN eff k ON k.run_id = c.run_id AND k.row_id = c.row_id AND k.metric = 'Correctness'), chosen AS (SELECT run_id, row_id, generated_answer, new_tokens FROM (SELECT *, row_number() OVER (PARTITION BY run_id, row_id ORDER BY finished_at DESC, generated_answer) AS rn FROM generations WHERE generated_answer IS NOT NULL) WHERE rn = 1), qa AS (SELECT DISTINCT row_id, question, answer, context, category FROM qa_rows), pairs AS (SELECT run_id AS tuned_run_id, baseline_run_id FROM runs WHERE kind = 'tuned' AND baseline_run_id IS NOT NULL), pool AS (SELECT rc.run_id, rc.row_id, q.question, q.answer AS expected_answer, b.generated_answer AS baseline_answer, t.generated_answer AS finetuned_answer, rc.relevancy, rc.correctness FROM rc JOIN pairs p ON p.tuned_run_id = rc.run_id LEFT JOIN chosen t ON t.run_id = rc.run_id AND t.row_id = rc.row_id LEFT JOIN chosen b ON b.run_id = p.baseline_run_id AND b.row_id = rc.row_id LEFT JOIN qa q ON q.row_id = rc.row_id WHERE rc.correctness >= 0.60),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY run_id ORDER BY correctness DESC, row_id) AS INTEGER) AS rank, count(*) OVER (PARTITION BY run_id) AS n_passing FROM pool)
SELECT run_id, rank, row_id, question, expected_answer, baseline_answer, finetuned_answer, relevancy, correctness, n_passing FROM ranked WHERE rank <= 5
