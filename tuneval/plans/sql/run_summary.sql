WITH cases AS (SELECT DISTINCT run_id, row_id FROM generations),
s AS (SELECT run_id, row_id, bool_or(score IS NOT NULL) AS ok FROM metric_scores GROUP BY run_id, row_id),
pc AS (SELECT c.run_id, c.row_id, s.ok IS NOT NULL AS has_row, coalesce(s.ok, false) AS ok FROM cases c LEFT JOIN s USING (run_id, row_id))
SELECT r.run_id, r.model, r.dataset, r.judge, r.threshold, count(*) AS n_samples,
  count(*) FILTER (WHERE pc.has_row AND NOT pc.ok) AS n_failed
FROM pc JOIN runs r USING (run_id) WHERE r.kind IN ('baseline', 'tuned')
GROUP BY r.run_id, r.model, r.dataset, r.judge, r.threshold
