-- Counts of the delivered-listings ingest per run (the rows the ingest job reports after writing).
WITH c AS (
  SELECT *, TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) AS price2,
            TRY_CAST(CAST(rating AS VARCHAR) AS DECIMAL(3,2)) AS rating2
  FROM listings),
checked AS (
  SELECT *, CASE WHEN title IS NULL OR platform IS NULL OR length(title) > 500 OR length(platform) > 50
                      OR length(category) > 100 OR length(COALESCE(currency, 'USD')) > 10
                      OR (price IS NOT NULL AND price2 IS NULL) OR (rating IS NOT NULL AND rating2 IS NULL)
                 THEN 1 ELSE 0 END AS bad
  FROM c),
firsts AS (
  SELECT * FROM checked WHERE bad = 0
  QUALIFY row_number() OVER (PARTITION BY title, platform ORDER BY arrival_seq) = 1),
fresh AS (
  SELECT run_id, count(*) AS n FROM firsts f
  WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.title = f.title AND p.platform = f.platform)
  GROUP BY run_id),
per AS (SELECT run_id, count(*) AS listing_rows, sum(bad) AS errors FROM checked GROUP BY run_id)
SELECT per.run_id, listing_rows, listing_rows - errors AS products_stored, errors::BIGINT AS errors,
       COALESCE(fresh.n, 0) AS inserted, listing_rows - errors - COALESCE(fresh.n, 0) AS duplicates,
       CASE WHEN listing_rows = 0 THEN 0.0 ELSE (listing_rows - errors) * 100.0 / listing_rows END AS success_rate
FROM per LEFT JOIN fresh ON per.run_id = fresh.run_id
