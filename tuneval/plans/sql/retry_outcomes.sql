WITH a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id, attempt ORDER BY run_id DESC NULLS LAST, row_id DESC NULLS LAST, metric DESC NULLS LAST, purpose DESC NULLS LAST, judge DESC NULLS LAST, ts DESC NULLS LAST, logged_at DESC NULLS LAST, prompt_chars DESC NULLS LAST, max_tokens DESC NULLS LAST, tokens DESC NULLS LAST, schema_name DESC NULLS LAST, reply DESC NULLS LAST, error DESC NULLS LAST) AS dup FROM judge_calls) WHERE dup = 1)
SELECT request_id, arg_min(run_id, attempt) AS run_id, count(*) AS n_attempts,
  CASE WHEN bool_or(reply IS NOT NULL) THEN 'success' WHEN max(attempt) = 5 THEN 'terminal' ELSE 'incomplete' END AS outcome,
  count(*) FILTER (WHERE CASE WHEN error IS NULL THEN NULL WHEN contains(lower(error), '429') OR contains(lower(error), 'rate_limit') THEN 'rate_limit' ELSE 'other' END = 'rate_limit') AS n_rate_limited,
  CAST(coalesce(sum(CASE WHEN CASE WHEN error IS NULL THEN NULL WHEN contains(lower(error), '429') OR contains(lower(error), 'rate_limit') THEN 'rate_limit' ELSE 'other' END = 'rate_limit' THEN 20 WHEN CASE WHEN error IS NULL THEN NULL WHEN contains(lower(error), '429') OR contains(lower(error), 'rate_limit') THEN 'rate_limit' ELSE 'other' END = 'other' AND attempt < 5 THEN 5 ELSE 0 END), 0) AS BIGINT) AS wait_seconds,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM a GROUP BY request_id
