SELECT dataset, row_id, row_number() OVER (PARTITION BY dataset ORDER BY md5('42:' || CAST(row_id AS VARCHAR)), row_id) - 1 AS position
FROM (SELECT DISTINCT row_id, dataset FROM qa_rows WHERE split = 'train')
