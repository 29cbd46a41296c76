WITH pairs AS (SELECT run_id AS tuned_run_id, baseline_run_id FROM runs WHERE kind = 'tuned' AND baseline_run_id IS NOT NULL),
used AS (SELECT DISTINCT run_id, rubric_hash FROM metric_scores WHERE metric = 'Correctness' AND rubric_hash IS NOT NULL),
n AS (SELECT p.tuned_run_id, count(DISTINCT u.rubric_hash) AS n_score_rubrics FROM pairs p JOIN used u ON u.run_id IN (p.tuned_run_id, p.baseline_run_id) GROUP BY p.tuned_run_id)
SELECT p.tuned_run_id AS run_id, p.baseline_run_id, t.rubric_hash AS tuned_rubric, b.rubric_hash AS baseline_rubric,
  coalesce(n.n_score_rubrics, 0) AS n_score_rubrics,
  (t.rubric_hash IS DISTINCT FROM b.rubric_hash) OR coalesce(n.n_score_rubrics, 0) > 1 AS mismatch
FROM pairs p LEFT JOIN runs t ON t.run_id = p.tuned_run_id LEFT JOIN runs b ON b.run_id = p.baseline_run_id
  LEFT JOIN n ON n.tuned_run_id = p.tuned_run_id
