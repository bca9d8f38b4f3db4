-- Per platform over product-days: rows, mean price, mean score, winning rows.
SELECT p.platform, count(*) AS total_products,
       sum(p.price)::DOUBLE / count(p.price) AS avg_price,
       sum(m.opportunity_score)::DOUBLE / count(m.opportunity_score) AS avg_opportunity_score,
       count(*) FILTER (WHERE m.opportunity_score >= 7.00) AS winning_products_count
FROM products p JOIN product_metrics m ON p.id = m.product_id
GROUP BY p.platform
