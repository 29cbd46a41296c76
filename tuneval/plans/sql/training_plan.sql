WITH t AS (SELECT dataset, count(DISTINCT row_id) FILTER (WHERE length(coalesce(trim(question, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '')) > 0 AND length(coalesce(trim(answer, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '')) > 0) AS n_rows
           FROM qa_rows WHERE split = 'train' GROUP BY dataset)
SELECT dataset, n_rows, CAST(ceil(n_rows / 16) AS BIGINT) AS total_steps, CAST(ceil(ceil(n_rows / 16) * 3 / 100) AS BIGINT) AS warmup_steps FROM t
