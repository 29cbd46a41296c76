WITH eff AS (SELECT run_id, row_id, metric, arg_max(score, attempt) AS score FROM metric_scores WHERE score IS NOT NULL GROUP BY run_id, row_id, metric),
s AS (SELECT e.run_id, e.metric, count(*) AS n,
        avg(CASE WHEN e.score >= coalesce(r.threshold, 0.7) THEN 1.0 ELSE 0.0 END) AS p
      FROM eff e LEFT JOIN runs r USING (run_id) GROUP BY e.run_id, e.metric)
SELECT run_id, metric, n, p AS pass_rate,
  (p + 1.96 * 1.96 / (2.0 * n)) / (1 + 1.96 * 1.96 / n)
    - 1.96 * sqrt(p * (1 - p) / n + 1.96 * 1.96 / (4.0 * n * n)) / (1 + 1.96 * 1.96 / n) AS pass_rate_low,
  (p + 1.96 * 1.96 / (2.0 * n)) / (1 + 1.96 * 1.96 / n)
    + 1.96 * sqrt(p * (1 - p) / n + 1.96 * 1.96 / (4.0 * n * n)) / (1 + 1.96 * 1.96 / n) AS pass_rate_high
FROM s
