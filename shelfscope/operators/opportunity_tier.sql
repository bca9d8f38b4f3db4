-- Batch tier of every stored score: high from 7.50, medium from 5.50, else low (NULL counts as 0).
SELECT id, opportunity_score,
       CASE WHEN COALESCE(opportunity_score, 0) >= 7.50 THEN 'high'
            WHEN COALESCE(opportunity_score, 0) >= 5.50 THEN 'medium' ELSE 'low' END AS tier
FROM product_metrics
