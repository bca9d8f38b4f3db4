-- Incoming rows in the catalogue's types, each marked with its first failing rule.
WITH c AS (
  SELECT *, TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) AS price2,
            TRY_CAST(CAST(rating AS VARCHAR) AS DECIMAL(3,2)) AS rating2,
            COALESCE(currency, 'USD') AS currency2
  FROM listings)
SELECT arrival_seq, run_id, source, title, platform, category, price2 AS price, currency2 AS currency, sales_count,
       rating2 AS rating, review_count, seller_info, product_url, image_urls, description, tags, collected_at,
  CASE WHEN title IS NULL THEN 'missing_title'
       WHEN platform IS NULL THEN 'missing_platform'
       WHEN length(title) > 500 OR length(platform) > 50 OR length(category) > 100 OR length(currency2) > 10
         THEN 'too_long'
       WHEN price IS NOT NULL AND price2 IS NULL THEN 'price_overflow'
       WHEN rating IS NOT NULL AND rating2 IS NULL THEN 'rating_overflow' END AS reject_reason
FROM c
