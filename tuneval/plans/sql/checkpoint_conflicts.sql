WITH l AS (SELECT DISTINCT run_id, line_no, line FROM checkpoint_lines),
u AS (SELECT run_id, line_no, CAST(line AS JSON) AS j FROM l WHERE json_valid(line) AND json_type(CAST(line AS JSON)) = 'OBJECT'
      AND json_type(CAST(line AS JSON), '$.idx') IN ('BIGINT', 'UBIGINT')),
e AS (SELECT run_id, line_no, CAST(json_extract(j, '$.idx') AS BIGINT) AS row_id,
        unnest(map_entries(CAST(json_extract(j, '$.scores') AS MAP(VARCHAR, JSON)))) AS e
      FROM u WHERE json_type(j, '$.scores') = 'OBJECT'),
s AS (SELECT run_id, line_no, row_id, e.key AS metric, CAST(e.value AS DOUBLE) AS score FROM e
      WHERE json_type(e.value) IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
SELECT run_id, row_id, metric, count(*) AS n_lines, count(DISTINCT score) AS n_values, min(score) AS min_score,
  max(score) AS max_score, min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM s GROUP BY run_id, row_id, metric HAVING count(DISTINCT score) > 1
