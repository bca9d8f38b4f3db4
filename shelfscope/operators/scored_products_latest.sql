-- Each product joined to its newest metrics row: greatest date_analyzed, then created_at, then id.
WITH newest AS (
  SELECT * FROM product_metrics WHERE product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY date_analyzed DESC, created_at DESC, id DESC) = 1)
SELECT p.id AS product_id, p.title, p.platform, p.category, p.price, p.created_at,
       m.id AS metric_id, m.date_analyzed, m.trend_score, m.competition_level, m.profit_potential,
       m.market_demand, m.ai_recommendation, m.opportunity_score, m.created_at AS metric_created_at
FROM products p JOIN newest m ON p.id = m.product_id
