-- Metrics rows whose tier differs from that of their product's usable row just before.
WITH scored AS (
  SELECT id, product_id, created_at, opportunity_score AS score,
         CASE WHEN opportunity_score >= 7.50 THEN 'high' WHEN opportunity_score >= 5.50 THEN 'medium' ELSE 'low' END AS tier
  FROM product_metrics WHERE product_id IS NOT NULL AND opportunity_score <> 0),
steps AS (
  SELECT *, lag(tier) OVER w AS old_tier, lag(score) OVER w AS old_score
  FROM scored WINDOW w AS (PARTITION BY product_id ORDER BY created_at, id))
SELECT id AS metric_id, product_id, created_at AS changed_at, old_tier, tier AS new_tier, old_score, score AS new_score
FROM steps WHERE old_tier <> tier
