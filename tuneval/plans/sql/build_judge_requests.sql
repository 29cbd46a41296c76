SELECT request_id, arg_min(run_id, attempt) AS run_id, arg_min(row_id, attempt) AS row_id,
  arg_min(metric, attempt) AS metric, arg_min(purpose, attempt) AS purpose,
  CAST(arg_min(prompt_chars // 4 + max_tokens, attempt) AS BIGINT) AS estimated_tokens,
  arg_min(schema_name IS NOT NULL, attempt) AS json_mode, 0.0 AS temperature,
  arg_min(prompt_chars // 4 + max_tokens, attempt) <= 140000 AS fits_budget
FROM judge_calls GROUP BY request_id
