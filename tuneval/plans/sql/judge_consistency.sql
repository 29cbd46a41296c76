WITH ok AS (SELECT DISTINCT run_id, row_id, metric, attempt, score FROM metric_scores WHERE score IS NOT NULL),
k AS (SELECT run_id, row_id, metric, count(*) AS n_ok, max(score) - min(score) AS spread FROM ok GROUP BY run_id, row_id, metric)
SELECT run_id, metric, count(*) AS n_cases, count(*) FILTER (WHERE n_ok > 1) AS n_repeated,
  count(*) FILTER (WHERE n_ok > 1 AND spread > 0) AS n_disagreeing,
  avg(spread) FILTER (WHERE n_ok > 1) AS mean_spread, max(spread) FILTER (WHERE n_ok > 1) AS max_spread
FROM k GROUP BY run_id, metric
