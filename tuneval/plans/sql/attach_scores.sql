WITH eff AS (SELECT run_id, row_id, metric, arg_max(score, attempt) AS score FROM metric_scores WHERE score IS NOT NULL GROUP BY run_id, row_id, metric), cases AS (SELECT DISTINCT run_id, row_id FROM generations), rc AS (SELECT c.run_id, c.row_id, coalesce(r.score, 0.0) AS relevancy, coalesce(k.score, 0.0) AS correctness, r.score IS NULL AS relevancy_missing, k.score IS NULL AS correctness_missing FROM cases c LEFT JOIN eff r ON r.run_id = c.run_id AND r.row_id = c.row_id AND r.metric = 'AnswerRelevancyMetric' LEFT JOIN eff k ON k.run_id = c.run_id AND k.row_id = c.row_id AND k.metric = 'Correctness')
SELECT * FROM rc
