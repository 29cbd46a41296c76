WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, line_no ORDER BY line DESC NULLS LAST) AS dup FROM checkpoint_lines) WHERE dup = 1),
u AS (SELECT run_id, line_no, CAST(line AS JSON) AS j FROM l WHERE json_valid(line) AND json_type(CAST(line AS JSON)) = 'OBJECT'
      AND json_type(CAST(line AS JSON), '$.idx') IN ('BIGINT', 'UBIGINT'))
SELECT DISTINCT g.run_id, g.row_id FROM generations g
WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.run_id = g.run_id AND CAST(json_extract(u.j, '$.idx') AS BIGINT) = g.row_id)
