SELECT dataset, question_field, answer_field, context_field, question_field IS NOT NULL AND answer_field IS NOT NULL AS ok FROM (
SELECT dataset,
  CASE WHEN bool_or(question IS NOT NULL AND length(question) > 0) THEN 'question' END AS question_field,
  CASE WHEN bool_or(answer IS NOT NULL AND length(answer) > 0) THEN 'answer' END AS answer_field,
  CASE WHEN bool_or(context IS NOT NULL AND length(context) > 0) THEN 'context'
       WHEN bool_or(retrieval_context IS NOT NULL AND len(retrieval_context) > 0) THEN 'retrieval_context' END AS context_field
FROM qa_rows GROUP BY dataset)
