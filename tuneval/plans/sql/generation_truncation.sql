WITH chosen AS (SELECT run_id, row_id, generated_answer, new_tokens FROM (SELECT *, row_number() OVER (PARTITION BY run_id, row_id ORDER BY finished_at DESC, generated_answer) AS rn FROM generations WHERE generated_answer IS NOT NULL) WHERE rn = 1)
SELECT c.run_id, count(*) AS n_answers,
  count(*) FILTER (WHERE c.new_tokens >= coalesce(r.max_new_tokens, 256)) AS n_truncated,
  count(*) FILTER (WHERE c.new_tokens >= coalesce(r.max_new_tokens, 256)) / count(*) AS truncated_share
FROM chosen c LEFT JOIN runs r USING (run_id) GROUP BY c.run_id
