-- Every stored prompt with the number and the outcome of its replies.
WITH r AS (
  SELECT prompt_hash, response,
         response IS NOT NULL AND error IS NULL AND NOT starts_with(response, 'Error')
           AND NOT starts_with(response, 'Connection error') AS good
  FROM responses),
found AS (
  SELECT prompt_hash, count(*) AS attempts, count(*) FILTER (good) AS good,
         count(*) FILTER (good AND regexp_matches(lower(response),
           'score[:\s]+\d|\d[/\s]*(out of |/)?\s*10|rating[:\s]+\d')) AS scored
  FROM r GROUP BY prompt_hash)
SELECT p.prompt_hash, p.product_id, p.task, p.system, p.prompt, coalesce(f.attempts, 0) AS attempts,
       CASE WHEN f.attempts IS NULL THEN 'unanswered' WHEN f.good = 0 THEN 'failed'
            WHEN p.task IN ('trend', 'demand') AND f.scored = 0 THEN 'unscored' ELSE 'usable' END AS outcome
FROM prompts p LEFT JOIN found f ON p.prompt_hash = f.prompt_hash
