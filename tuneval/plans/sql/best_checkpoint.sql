WITH r AS (SELECT DISTINCT run_id, step, row_id, loss, mask FROM token_losses),
tok AS (SELECT run_id, step, unnest(loss) AS l, unnest(mask) AS m FROM r),
vl AS (SELECT run_id, step, sum(l) FILTER (WHERE m AND l IS NOT NULL) / count(*) FILTER (WHERE m AND l IS NOT NULL) AS val_loss
       FROM tok GROUP BY run_id, step HAVING count(*) FILTER (WHERE m AND l IS NOT NULL) > 0)
SELECT run_id, arg_min(step, (val_loss, step)) AS best_step, min(val_loss) AS best_loss, count(*) AS n_checkpoints FROM vl GROUP BY run_id
