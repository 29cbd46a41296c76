WITH cases AS (SELECT DISTINCT run_id, row_id FROM generations), chosen AS (SELECT run_id, row_id, generated_answer, new_tokens FROM (SELECT *, row_number() OVER (PARTITION BY run_id, row_id ORDER BY finished_at DESC, generated_answer) AS rn FROM generations WHERE generated_answer IS NOT NULL) WHERE rn = 1), qa AS (SELECT DISTINCT row_id, question, answer, context, category FROM qa_rows)
SELECT c.run_id, c.row_id, q.question, q.answer AS expected_answer, ch.generated_answer, q.context
FROM cases c LEFT JOIN chosen ch USING (run_id, row_id) LEFT JOIN qa q USING (row_id)
