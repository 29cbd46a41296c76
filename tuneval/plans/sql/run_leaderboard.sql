WITH eff AS (SELECT run_id, row_id, metric, arg_max(score, attempt) AS score FROM metric_scores WHERE score IS NOT NULL GROUP BY run_id, row_id, metric),
per_run AS (SELECT run_id, avg(score) AS correctness_avg, count(*) AS n FROM eff WHERE metric = 'Correctness' GROUP BY run_id)
SELECT r.dataset, CAST(row_number() OVER (PARTITION BY r.dataset ORDER BY p.correctness_avg DESC, r.run_id) AS INTEGER) AS rank,
  r.run_id, r.kind, p.correctness_avg, p.n
FROM per_run p JOIN runs r USING (run_id) WHERE r.kind IN ('baseline', 'tuned')
