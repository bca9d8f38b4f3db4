-- Every product joined to all of its metrics rows (one row per product-day).
SELECT p.id AS product_id, p.title, p.platform, p.category, p.price, p.created_at,
       m.id AS metric_id, m.date_analyzed, m.trend_score, m.competition_level, m.profit_potential,
       m.market_demand, m.ai_recommendation, m.opportunity_score, m.created_at AS metric_created_at
FROM products p JOIN product_metrics m ON p.id = m.product_id
