-- Products older than 30 days with no metrics row scoring 7.00 or more.
SELECT DISTINCT p.id AS product_id
FROM products p
WHERE p.created_at < TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 30 DAY
  AND NOT EXISTS (SELECT 1 FROM product_metrics m WHERE m.product_id = p.id AND m.opportunity_score >= 7.00)
