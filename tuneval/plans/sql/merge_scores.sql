SELECT run_id, row_id, metric, score, error, attempt, scored_at, rubric_hash FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, row_id, metric ORDER BY (score IS NOT NULL) DESC, attempt DESC) AS rn
  FROM metric_scores) WHERE rn = 1
