WITH cov AS (SELECT dataset, count(*) AS n_rows, count(*) FILTER (WHERE context IS NOT NULL AND length(context) > 0) AS n_with_context, 5 * count(*) FILTER (WHERE context IS NOT NULL AND length(context) > 0) >= 4 * count(*) AS has_context FROM (SELECT DISTINCT row_id, dataset, context FROM qa_rows WHERE split = 'golden_eval') GROUP BY dataset)
SELECT dataset, n_rows, n_with_context, has_context FROM cov
