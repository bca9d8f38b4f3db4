-- Counts and exact sums of all product-days per day, platform and category.
SELECT m.date_analyzed, p.platform, p.category, count(*) AS row_count,
       count(p.price) AS price_count, CAST(coalesce(sum(p.price), 0) AS DECIMAL(20, 2)) AS price_sum,
       count(m.trend_score) AS trend_count, CAST(coalesce(sum(m.trend_score), 0) AS DECIMAL(15, 2)) AS trend_sum,
       count(m.opportunity_score) AS score_count,
       CAST(coalesce(sum(m.opportunity_score), 0) AS DECIMAL(15, 2)) AS score_sum,
       count(*) FILTER (m.opportunity_score >= 7.00) AS winning_count
FROM products p JOIN product_metrics m ON p.id = m.product_id
GROUP BY m.date_analyzed, p.platform, p.category
