-- Products never scored or with a metrics row older than 7 days, once per such row; newest 100.
SELECT p.id, p.title, p.platform, p.category, p.price, p.created_at
FROM products p LEFT JOIN product_metrics m ON p.id = m.product_id
WHERE m.id IS NULL OR m.created_at < TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 7 DAY
ORDER BY p.created_at DESC, p.id ASC, m.id ASC NULLS FIRST
LIMIT 100
