-- Products with a listing newer than the stored row, as that listing leaves them.
WITH checked AS (
  SELECT *, TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) AS price2,
            TRY_CAST(CAST(rating AS VARCHAR) AS DECIMAL(3,2)) AS rating2, COALESCE(currency, 'USD') AS currency2
  FROM (SELECT DISTINCT ON (arrival_seq) * FROM listings)),
good AS (
  SELECT * FROM checked
  WHERE title IS NOT NULL AND platform IS NOT NULL AND length(title) <= 500 AND length(platform) <= 50
    AND coalesce(length(category), 0) <= 100 AND length(currency2) <= 10
    AND (price IS NULL OR price2 IS NOT NULL) AND (rating IS NULL OR rating2 IS NOT NULL)),
newer AS (
  SELECT p.id, p.price AS previous_price, p.currency AS old_currency, p.sales_count AS old_sales, p.rating AS old_rating,
         p.review_count AS old_reviews, g.price2, g.currency2, g.sales_count, g.rating2, g.review_count, g.collected_at,
         row_number() OVER (PARTITION BY p.id ORDER BY g.collected_at DESC, g.arrival_seq DESC) AS n
  FROM products p JOIN good g ON p.title = g.title AND p.platform = g.platform AND g.collected_at > p.updated_at)
SELECT id, previous_price, CASE WHEN price2 <> 0 THEN price2 ELSE previous_price END AS price,
       CASE WHEN price2 <> 0 THEN currency2 ELSE old_currency END AS currency,
       coalesce(sales_count, old_sales) AS sales_count, coalesce(rating2, old_rating) AS rating,
       coalesce(review_count, old_reviews) AS review_count, collected_at AS updated_at
FROM newer WHERE n = 1
