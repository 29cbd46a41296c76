WITH a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id, attempt ORDER BY run_id DESC NULLS LAST, row_id DESC NULLS LAST, metric DESC NULLS LAST, purpose DESC NULLS LAST, judge DESC NULLS LAST, ts DESC NULLS LAST, logged_at DESC NULLS LAST, prompt_chars DESC NULLS LAST, max_tokens DESC NULLS LAST, tokens DESC NULLS LAST, schema_name DESC NULLS LAST, reply DESC NULLS LAST, error DESC NULLS LAST) AS dup FROM judge_calls) WHERE dup = 1),
s AS (SELECT request_id, attempt, trim(reply, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS s FROM a WHERE reply IS NOT NULL),
f AS (SELECT *, regexp_extract(s, '(?s)[{\[].*[}\]]') AS span, split_part(s, '```', 2) AS fence FROM s)
SELECT request_id, attempt,
  CASE WHEN span <> '' THEN span
       WHEN starts_with(s, '```') THEN trim(CASE WHEN starts_with(fence, 'json') THEN substring(fence, 5) ELSE fence END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)))
       ELSE s END AS extracted
FROM f
