-- Demand: the latest demand reply's score (5 without one) plus sales and review boosts, clamped to 1-10.
WITH r AS (
  SELECT product_id, response FROM responses
  WHERE task = 'demand' AND response IS NOT NULL AND error IS NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY answered_at DESC, prompt_hash DESC) = 1),
x AS (SELECT product_id, response, TRY_CAST(CASE WHEN regexp_matches(lower(response), 'score[:\s]+(\d+(?:\.\d+)?)') THEN regexp_extract(lower(response), 'score[:\s]+(\d+(?:\.\d+)?)', 1)
            WHEN regexp_matches(lower(response), '(\d+(?:\.\d+)?)[/\s]*(?:out of |/)?\s*10') THEN regexp_extract(lower(response), '(\d+(?:\.\d+)?)[/\s]*(?:out of |/)?\s*10', 1)
            WHEN regexp_matches(lower(response), 'rating[:\s]+(\d+(?:\.\d+)?)') THEN regexp_extract(lower(response), 'rating[:\s]+(\d+(?:\.\d+)?)', 1) END AS DOUBLE) AS v FROM r),
s AS (SELECT product_id, response, CASE WHEN v IS NULL THEN 5.0 ELSE least(10.0, greatest(1.0, v)) END AS score FROM x)
SELECT p.id, least(10.0, greatest(1.0, COALESCE(s.score, 5.0)
         + CASE WHEN p.sales_count > 1000 THEN 1.5 WHEN p.sales_count > 100 THEN 1.0 ELSE 0 END
         + CASE WHEN p.review_count > 500 THEN 1.0 ELSE 0 END)) AS market_demand
FROM products p LEFT JOIN s ON p.id = s.product_id
