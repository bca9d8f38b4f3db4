-- Products never scored or whose newest metrics row is over 7 days old, each once; newest 100.
WITH last AS (SELECT product_id, max(created_at) AS last_at FROM product_metrics GROUP BY product_id),
due AS (
  SELECT p.id, p.title, p.platform, p.category, p.price, p.created_at
  FROM products p LEFT JOIN last l ON p.id = l.product_id
  WHERE l.product_id IS NULL OR l.last_at < TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 7 DAY),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY created_at DESC, id ASC) AS INTEGER) AS position FROM due)
SELECT * FROM ranked WHERE position <= 100
