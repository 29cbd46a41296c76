WITH n AS (SELECT run_id, row_id, count(*) AS n_attempts FROM (SELECT DISTINCT * FROM generations) GROUP BY run_id, row_id),
pick AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, row_id ORDER BY (generated_answer IS NOT NULL) DESC, finished_at DESC, generated_answer, error) AS rn FROM generations) WHERE rn = 1)
SELECT p.run_id, p.row_id, p.generated_answer, p.new_tokens, p.finished_at, p.error, n.n_attempts
FROM pick p JOIN n USING (run_id, row_id)
