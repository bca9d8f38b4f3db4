-- New catalogue rows without their ids: the first accepted arrival of each key absent from the catalogue.
WITH c AS (
  SELECT *, TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) AS price2,
            TRY_CAST(CAST(rating AS VARCHAR) AS DECIMAL(3,2)) AS rating2, COALESCE(currency, 'USD') AS currency2
  FROM listings),
ok AS (
  SELECT * FROM c
  WHERE title IS NOT NULL AND platform IS NOT NULL AND length(title) <= 500 AND length(platform) <= 50
    AND COALESCE(length(category), 0) <= 100 AND length(currency2) <= 10
    AND NOT (price IS NOT NULL AND price2 IS NULL) AND NOT (rating IS NOT NULL AND rating2 IS NULL)),
firsts AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY title, platform ORDER BY arrival_seq) = 1),
fresh AS (
  SELECT * FROM firsts f WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.title = f.title AND p.platform = f.platform))
SELECT title, platform, category, price2 AS price, currency2 AS currency, sales_count, rating2 AS rating,
       review_count, seller_info, product_url, image_urls, description, tags,
       TIMESTAMP '2027-01-01 00:00:00' AS created_at, TIMESTAMP '2027-01-01 00:00:00' AS updated_at
FROM fresh
