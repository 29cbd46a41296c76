WITH r AS (SELECT DISTINCT run_id, step, row_id, loss, mask FROM token_losses),
tok AS (SELECT run_id, step, row_id, unnest(loss) AS l, unnest(mask) AS m FROM r),
per AS (SELECT run_id, step, row_id, count(*) FILTER (WHERE m AND l IS NOT NULL) AS n, coalesce(sum(l) FILTER (WHERE m AND l IS NOT NULL), 0) AS s FROM tok GROUP BY run_id, step, row_id),
keys AS (SELECT DISTINCT run_id, step FROM r)
SELECT k.run_id, k.step, CASE WHEN sum(p.n) > 0 THEN sum(p.s) / sum(p.n) END AS val_loss, coalesce(sum(p.n), 0) AS n_tokens,
  count(*) FILTER (WHERE p.n > 0) AS n_rows
FROM keys k LEFT JOIN per p USING (run_id, step) GROUP BY k.run_id, k.step
