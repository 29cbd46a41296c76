SELECT row_id, dataset, split, category, q AS question, a AS answer, context,
  length(coalesce(q, '')) > 0 AND length(coalesce(a, '')) > 0 AS valid,
  CASE WHEN length(coalesce(q, '')) > 0 AND length(coalesce(a, '')) > 0 THEN NULL
       WHEN length(coalesce(q, '')) = 0 THEN 'missing_question' ELSE 'missing_answer' END AS reason
FROM (SELECT DISTINCT row_id, dataset, split, category, trim(question, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS q, trim(answer, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS a, context FROM qa_rows)
