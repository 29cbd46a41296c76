SELECT dataset, split, count(DISTINCT row_id) AS n_rows, count(*) AS n_landed FROM qa_rows GROUP BY dataset, split
