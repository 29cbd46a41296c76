WITH a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id, attempt ORDER BY run_id DESC NULLS LAST, row_id DESC NULLS LAST, metric DESC NULLS LAST, purpose DESC NULLS LAST, judge DESC NULLS LAST, ts DESC NULLS LAST, logged_at DESC NULLS LAST, prompt_chars DESC NULLS LAST, max_tokens DESC NULLS LAST, tokens DESC NULLS LAST, schema_name DESC NULLS LAST, reply DESC NULLS LAST, error DESC NULLS LAST) AS dup FROM judge_calls) WHERE dup = 1)
SELECT request_id, attempt, CASE WHEN error IS NULL THEN NULL WHEN contains(lower(error), '429') OR contains(lower(error), 'rate_limit') THEN 'rate_limit' ELSE 'other' END AS error_class,
  CAST(CASE WHEN CASE WHEN error IS NULL THEN NULL WHEN contains(lower(error), '429') OR contains(lower(error), 'rate_limit') THEN 'rate_limit' ELSE 'other' END = 'rate_limit' THEN 20 WHEN attempt = 5 THEN NULL ELSE 5 END AS INTEGER) AS wait_seconds,
  attempt >= 5 AS terminal
FROM a WHERE error IS NOT NULL
