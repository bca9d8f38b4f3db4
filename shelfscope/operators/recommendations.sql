-- Each product's latest successful advice reply, unparsed; NULL without one.
WITH r AS (
  SELECT product_id, response FROM responses
  WHERE task = 'recommendation' AND response IS NOT NULL AND error IS NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY answered_at DESC, prompt_hash DESC) = 1)
SELECT p.id, r.response AS ai_recommendation FROM products p LEFT JOIN r ON p.id = r.product_id
