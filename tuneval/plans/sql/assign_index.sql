SELECT run_id, row_id, row_number() OVER (PARTITION BY run_id ORDER BY row_id) - 1 AS idx
FROM (SELECT DISTINCT run_id, row_id FROM generations)
