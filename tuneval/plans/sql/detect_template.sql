WITH r AS (SELECT template, bos || turn_open || user_role || chr(10) || 'q' || turn_close || turn_open || model_role || chr(10) || 'a' || turn_close AS text FROM chat_templates),
f AS (SELECT template, CASE WHEN contains(text, '<|turn>user') THEN 'turn' WHEN contains(text, '<start_of_turn>user') THEN 'start_of_turn' ELSE 'unknown' END AS family FROM r)
SELECT template, family,
  CASE family WHEN 'turn' THEN '<|turn>user' || chr(10) WHEN 'start_of_turn' THEN '<start_of_turn>user' || chr(10) END AS instruction_part,
  CASE family WHEN 'turn' THEN '<|turn>model' || chr(10) WHEN 'start_of_turn' THEN '<start_of_turn>model' || chr(10) END AS response_part
FROM f
