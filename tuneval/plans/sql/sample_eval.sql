SELECT dataset, row_id, CAST(draw AS INTEGER) AS draw FROM (
  SELECT dataset, row_id, row_number() OVER (PARTITION BY dataset ORDER BY md5('42:' || CAST(row_id AS VARCHAR)), row_id) AS draw
  FROM (SELECT DISTINCT row_id, dataset FROM qa_rows WHERE split = 'golden_eval')) WHERE draw <= 54
