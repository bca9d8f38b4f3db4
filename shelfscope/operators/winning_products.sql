-- Product columns plus score, trend, profit and advice for every metrics row scoring 7.00 or more.
SELECT p.*, m.opportunity_score, m.trend_score, m.profit_potential, m.ai_recommendation
FROM products p JOIN product_metrics m ON p.id = m.product_id
WHERE m.opportunity_score >= 7.00
ORDER BY m.opportunity_score DESC
