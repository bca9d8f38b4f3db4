-- Periods of unchanged price of every listed item.
WITH checked AS (
  SELECT *, TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) AS price2,
            TRY_CAST(CAST(rating AS VARCHAR) AS DECIMAL(3,2)) AS rating2, COALESCE(currency, 'USD') AS currency2
  FROM (SELECT DISTINCT ON (arrival_seq) * FROM listings)),
good AS (
  SELECT * FROM checked
  WHERE title IS NOT NULL AND platform IS NOT NULL AND length(title) <= 500 AND length(platform) <= 50
    AND coalesce(length(category), 0) <= 100 AND length(currency2) <= 10
    AND (price IS NULL OR price2 IS NOT NULL) AND (rating IS NULL OR rating2 IS NOT NULL)),
priced AS (SELECT title, platform, collected_at, arrival_seq, price2, upper(currency2) AS currency3 FROM good WHERE price2 > 0),
steps AS (
  SELECT *, CASE WHEN lag(price2) OVER w = price2 AND lag(currency3) OVER w = currency3 THEN 0 ELSE 1 END AS step
  FROM priced WINDOW w AS (PARTITION BY title, platform ORDER BY collected_at, arrival_seq)),
numbered AS (SELECT *, sum(step) OVER (PARTITION BY title, platform ORDER BY collected_at, arrival_seq) AS period FROM steps),
periods AS (
  SELECT title, platform, period, min(price2) AS price, min(currency3) AS currency, min(collected_at) AS valid_from,
         count(*) AS listing_count
  FROM numbered GROUP BY title, platform, period)
SELECT title, platform, CAST(period AS INTEGER) AS period, price, currency, valid_from,
       lead(valid_from) OVER (PARTITION BY title, platform ORDER BY period) AS valid_to, listing_count
FROM periods
