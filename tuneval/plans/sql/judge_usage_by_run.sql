WITH a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id, attempt ORDER BY run_id DESC NULLS LAST, row_id DESC NULLS LAST, metric DESC NULLS LAST, purpose DESC NULLS LAST, judge DESC NULLS LAST, ts DESC NULLS LAST, logged_at DESC NULLS LAST, prompt_chars DESC NULLS LAST, max_tokens DESC NULLS LAST, tokens DESC NULLS LAST, schema_name DESC NULLS LAST, reply DESC NULLS LAST, error DESC NULLS LAST) AS dup FROM judge_calls) WHERE dup = 1)
SELECT run_id, judge, count(DISTINCT request_id) AS n_requests, count(*) AS n_attempts,
  count(*) FILTER (WHERE error IS NOT NULL) AS n_errors, CAST(coalesce(sum(tokens), 0) AS BIGINT) AS tokens_reported,
  CAST(coalesce(sum(coalesce(tokens, prompt_chars // 4 + max_tokens)) FILTER (WHERE error IS NULL), 0) AS BIGINT) AS tokens_used
FROM a GROUP BY run_id, judge
