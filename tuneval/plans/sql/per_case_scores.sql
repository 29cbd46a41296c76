WITH eff AS (SELECT run_id, row_id, metric, arg_max(score, attempt) AS score FROM metric_scores WHERE score IS NOT NULL GROUP BY run_id, row_id, metric), cases AS (SELECT DISTINCT run_id, row_id FROM generations), qa AS (SELECT DISTINCT row_id, question, answer, context, category FROM qa_rows),
agg AS (SELECT run_id, row_id, map_from_entries(list(struct_pack(key := metric, value := floor(score * 1000 + 0.5) / 1000) ORDER BY metric)) AS scores FROM eff GROUP BY run_id, row_id)
SELECT c.run_id, c.row_id, coalesce(left(q.question, 100), '') AS question,
  coalesce(a.scores, map_from_entries([]::STRUCT(key VARCHAR, value DOUBLE)[])) AS scores
FROM cases c LEFT JOIN agg a USING (run_id, row_id) LEFT JOIN qa q USING (row_id)
