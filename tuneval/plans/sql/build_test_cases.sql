WITH cases AS (SELECT DISTINCT run_id, row_id FROM generations), chosen AS (SELECT run_id, row_id, generated_answer, new_tokens FROM (SELECT *, row_number() OVER (PARTITION BY run_id, row_id ORDER BY finished_at DESC, generated_answer) AS rn FROM generations WHERE generated_answer IS NOT NULL) WHERE rn = 1), cov AS (SELECT dataset, count(*) AS n_rows, count(*) FILTER (WHERE context IS NOT NULL AND length(context) > 0) AS n_with_context, 5 * count(*) FILTER (WHERE context IS NOT NULL AND length(context) > 0) >= 4 * count(*) AS has_context FROM (SELECT DISTINCT row_id, dataset, context FROM qa_rows WHERE split = 'golden_eval') GROUP BY dataset), qa AS (SELECT DISTINCT row_id, question, answer, context, category FROM qa_rows)
SELECT c.run_id, c.row_id, coalesce(q.question, '') AS input, coalesce(ch.generated_answer, '') AS actual_output,
  coalesce(q.answer, '') AS expected_output,
  CASE WHEN coalesce(cv.has_context, false) AND q.context IS NOT NULL AND length(q.context) > 0 THEN [q.context] END AS retrieval_context
FROM cases c LEFT JOIN chosen ch USING (run_id, row_id) LEFT JOIN runs r USING (run_id)
  LEFT JOIN cov cv ON cv.dataset = r.dataset LEFT JOIN qa q USING (row_id)
