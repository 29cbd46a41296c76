WITH cov AS (SELECT dataset, count(*) AS n_rows, count(*) FILTER (WHERE context IS NOT NULL AND length(context) > 0) AS n_with_context, 5 * count(*) FILTER (WHERE context IS NOT NULL AND length(context) > 0) >= 4 * count(*) AS has_context FROM (SELECT DISTINCT row_id, dataset, context FROM qa_rows WHERE split = 'golden_eval') GROUP BY dataset), act AS (SELECT r.run_id, m.metric FROM runs r LEFT JOIN cov c USING (dataset) JOIN metric_defs m ON (NOT m.needs_context OR coalesce(c.has_context, false)))
SELECT DISTINCT g.run_id, g.row_id, a.metric FROM generations g JOIN act a USING (run_id)
