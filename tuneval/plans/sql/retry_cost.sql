WITH a AS (SELECT DISTINCT request_id, attempt, run_id, judge, tokens, prompt_chars, max_tokens, error FROM judge_calls),
t AS (SELECT run_id, judge, count(*) FILTER (WHERE error IS NOT NULL) AS n_failed,
        CAST(coalesce(sum(coalesce(tokens, prompt_chars // 4 + max_tokens)) FILTER (WHERE error IS NOT NULL), 0) AS BIGINT) AS tokens_failed,
        CAST(sum(coalesce(tokens, prompt_chars // 4 + max_tokens)) AS BIGINT) AS tokens_total
      FROM a GROUP BY run_id, judge)
SELECT run_id, judge, n_failed, tokens_failed, tokens_total, tokens_failed / tokens_total AS failed_share FROM t
