WITH t AS (SELECT conv_id, turn, role, text FROM conversations),
r AS (SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, role NULLS LAST, text NULLS LAST) AS rn FROM t WHERE role IS DISTINCT FROM 'system'),
sys AS (SELECT conv_id, string_agg(text, chr(10) || chr(10) ORDER BY turn NULLS LAST, role NULLS LAST, text NULLS LAST) AS p FROM t WHERE role = 'system' AND text IS NOT NULL GROUP BY conv_id),
fu AS (SELECT conv_id, min(rn) AS fu FROM r WHERE role = 'user' GROUP BY conv_id),
m AS (SELECT r.conv_id, r.rn, CASE WHEN r.role = 'assistant' THEN 'model' ELSE r.role END AS role,
        CASE WHEN r.rn = fu.fu THEN coalesce(sys.p, 'You are a car repair assistant. Answer briefly and precisely about parts, diagnosis and procedure.') || chr(10) || chr(10) || coalesce(r.text, '') ELSE r.text END AS content
      FROM r JOIN fu USING (conv_id) LEFT JOIN sys USING (conv_id))
SELECT conv_id, list({'role': role, 'content': content} ORDER BY rn) AS messages FROM m GROUP BY conv_id
