WITH eff AS (SELECT run_id, row_id, metric, arg_max(score, attempt) AS score FROM metric_scores WHERE score IS NOT NULL GROUP BY run_id, row_id, metric), qa AS (SELECT DISTINCT row_id, question, answer, context, category FROM qa_rows)
SELECT e.run_id, q.category, e.metric, count(*) AS n, avg(e.score) AS avg_score,
  avg(CASE WHEN e.score >= coalesce(r.threshold, 0.7) THEN 1.0 ELSE 0.0 END) AS pass_rate
FROM eff e LEFT JOIN qa q USING (row_id) LEFT JOIN runs r USING (run_id)
GROUP BY e.run_id, q.category, e.metric
