-- Score of every trend or demand reply: the first pattern that matches, clamped to 1-10; 5 without a match.
WITH x AS (
  SELECT prompt_hash, answered_at, task, TRY_CAST(CASE WHEN regexp_matches(lower(response), 'score[:\s]+(\d+(?:\.\d+)?)') THEN regexp_extract(lower(response), 'score[:\s]+(\d+(?:\.\d+)?)', 1)
            WHEN regexp_matches(lower(response), '(\d+(?:\.\d+)?)[/\s]*(?:out of |/)?\s*10') THEN regexp_extract(lower(response), '(\d+(?:\.\d+)?)[/\s]*(?:out of |/)?\s*10', 1)
            WHEN regexp_matches(lower(response), 'rating[:\s]+(\d+(?:\.\d+)?)') THEN regexp_extract(lower(response), 'rating[:\s]+(\d+(?:\.\d+)?)', 1) END AS DOUBLE) AS v
  FROM responses WHERE task IN ('trend', 'demand') AND response IS NOT NULL)
SELECT prompt_hash, answered_at, task, CASE WHEN v IS NULL THEN 5.0 ELSE least(10.0, greatest(1.0, v)) END AS score
FROM x
