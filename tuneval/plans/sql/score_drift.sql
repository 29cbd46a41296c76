WITH eff AS (SELECT run_id, row_id, metric, arg_max(score, attempt) AS score FROM metric_scores WHERE score IS NOT NULL GROUP BY run_id, row_id, metric),
m AS (SELECT run_id, avg(score) AS correctness_avg, count(*) AS n FROM eff WHERE metric = 'Correctness' GROUP BY run_id),
r AS (SELECT r.dataset, r.judge, r.model, r.rubric_hash, r.run_id, r.started_at, m.n, m.correctness_avg FROM runs r JOIN m USING (run_id) WHERE r.kind = 'baseline')
SELECT dataset, judge, run_id, started_at, n, correctness_avg,
  lag(run_id) OVER w AS previous_run_id, lag(correctness_avg) OVER w AS previous_avg,
  floor((correctness_avg - lag(correctness_avg) OVER w) * 10000 + 0.5) / 10000 AS change
FROM r WINDOW w AS (PARTITION BY dataset, judge, model, rubric_hash ORDER BY started_at, run_id)
