WITH eff AS (SELECT run_id, row_id, metric, arg_max(score, attempt) AS score FROM metric_scores WHERE score IS NOT NULL GROUP BY run_id, row_id, metric), pairs AS (SELECT run_id AS tuned_run_id, baseline_run_id FROM runs WHERE kind = 'tuned' AND baseline_run_id IS NOT NULL),
m AS (SELECT run_id, avg(score) AS mean FROM eff WHERE metric = 'Correctness' GROUP BY run_id),
c AS (SELECT p.tuned_run_id, p.baseline_run_id, floor((coalesce(t.mean, 0.0) - coalesce(b.mean, 0.0)) * 10000 + 0.5) / 10000 AS change, b.mean IS NULL AS baseline_missing
      FROM pairs p LEFT JOIN m t ON t.run_id = p.tuned_run_id LEFT JOIN m b ON b.run_id = p.baseline_run_id)
SELECT tuned_run_id AS run_id, baseline_run_id, change AS correctness_change,
  CASE WHEN change >= 0.15 THEN 'SIGNIFICANT IMPROVEMENT' WHEN change >= 0.05 THEN 'MODERATE IMPROVEMENT' ELSE 'MARGINAL / FLAT' END AS verdict,
  change < 0 AS regressed, baseline_missing
FROM c
