-- Commercial value of every keyword reply: the first pattern that matches, unclamped; 5 without a match.
SELECT prompt_hash, answered_at, COALESCE(TRY_CAST(
  CASE WHEN regexp_matches(lower(response), 'commercial value[:\s]+(\d+(?:\.\d+)?)')
         THEN regexp_extract(lower(response), 'commercial value[:\s]+(\d+(?:\.\d+)?)', 1)
       WHEN regexp_matches(lower(response), 'value[:\s]+(\d+(?:\.\d+)?)')
         THEN regexp_extract(lower(response), 'value[:\s]+(\d+(?:\.\d+)?)', 1)
       WHEN regexp_matches(lower(response), '(\d+(?:\.\d+)?)[/\s]*(?:out of |/)?\s*10')
         THEN regexp_extract(lower(response), '(\d+(?:\.\d+)?)[/\s]*(?:out of |/)?\s*10', 1) END AS DOUBLE), 5.0)
  AS commercial_value
FROM responses WHERE task = 'keywords' AND response IS NOT NULL
