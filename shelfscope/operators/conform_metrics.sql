-- Metrics rows with defaults applied; orphans and over-long levels marked.
SELECT m.id, m.product_id, COALESCE(m.date_analyzed, DATE '2027-01-01') AS date_analyzed, m.competition_level,
       m.opportunity_score, COALESCE(m.created_at, TIMESTAMP '2027-01-01 00:00:00') AS created_at,
       CASE WHEN m.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = m.product_id)
              THEN 'orphan_product'
            WHEN length(m.competition_level) > 20 THEN 'too_long' END AS reject_reason
FROM product_metrics m
