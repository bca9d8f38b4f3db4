-- Pairs of a product and a metrics row scoring 8.00 or more written within an hour of its creation; top 10 per hour of the metrics row.
WITH pairs AS (
  SELECT date_trunc('hour', m.created_at) AS window_start, p.id AS product_id, m.id AS metric_id, p.title, p.platform,
         m.opportunity_score
  FROM products p JOIN product_metrics m ON p.id = m.product_id
  WHERE m.opportunity_score >= 8.00 AND m.created_at >= p.created_at AND m.created_at <= p.created_at + INTERVAL 1 HOUR),
ranked AS (
  SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY opportunity_score DESC, product_id,
                                               metric_id) AS INTEGER) AS rank,
         product_id, metric_id, title, platform, opportunity_score
  FROM pairs)
SELECT * FROM ranked WHERE rank <= 10
