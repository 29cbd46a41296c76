SELECT dataset, category, row_id, CAST(draw AS INTEGER) AS draw FROM (
  SELECT dataset, category, row_id, row_number() OVER (PARTITION BY dataset, category ORDER BY md5('42:' || CAST(row_id AS VARCHAR)), row_id) AS draw
  FROM (SELECT DISTINCT row_id, dataset, category FROM qa_rows WHERE split = 'golden_eval' AND category IS NOT NULL)) WHERE draw <= 6
