WITH eff AS (SELECT run_id, row_id, metric, arg_max(score, attempt) AS score FROM metric_scores WHERE score IS NOT NULL GROUP BY run_id, row_id, metric), summ AS (SELECT e.run_id, e.metric, avg(e.score) AS avg_score, avg(CASE WHEN e.score >= coalesce(r.threshold, 0.7) THEN 1.0 ELSE 0.0 END) AS pass_rate, count(*) AS n FROM eff e LEFT JOIN runs r USING (run_id) GROUP BY e.run_id, e.metric), pairs AS (SELECT run_id AS tuned_run_id, baseline_run_id FROM runs WHERE kind = 'tuned' AND baseline_run_id IS NOT NULL),
d AS (SELECT p.tuned_run_id, p.baseline_run_id, t.metric, coalesce(b.avg_score, 0.0) AS baseline_avg, t.avg_score AS tuned_avg,
  coalesce(b.pass_rate, 0.0) AS baseline_pass_rate, t.pass_rate AS tuned_pass_rate,
  floor((t.avg_score - coalesce(b.avg_score, 0.0)) * 10000 + 0.5) / 10000 AS avg_change,
  CASE WHEN coalesce(b.avg_score, 0.0) > 0 THEN floor(100.0 * (t.avg_score - b.avg_score) / b.avg_score * 100 + 0.5) / 100 ELSE 0.0 END AS relative_change_percent,
  floor((t.pass_rate - coalesce(b.pass_rate, 0.0)) * 10000 + 0.5) / 10000 AS pass_rate_change
  FROM pairs p JOIN summ t ON t.run_id = p.tuned_run_id LEFT JOIN summ b ON b.run_id = p.baseline_run_id AND b.metric = t.metric),
v AS (SELECT tuned_run_id, coalesce(max(avg_change) FILTER (WHERE metric = 'Correctness'), 0.0) AS c FROM d GROUP BY tuned_run_id)
SELECT d.*, CASE WHEN v.c >= 0.15 THEN 'SIGNIFICANT IMPROVEMENT' WHEN v.c >= 0.05 THEN 'MODERATE IMPROVEMENT' ELSE 'MARGINAL / FLAT' END AS verdict
FROM d JOIN v USING (tuned_run_id)
