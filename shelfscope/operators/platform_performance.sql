-- Per platform: rows, mean score, rows scoring 7.00 or more; best mean first (NULL first), then platform.
WITH agg AS (
  SELECT p.platform, count(*) AS total_products,
         sum(m.opportunity_score)::DOUBLE / count(m.opportunity_score) AS avg_opportunity_score,
         count(*) FILTER (WHERE m.opportunity_score >= 7.00) AS high_opportunity_count
  FROM products p JOIN product_metrics m ON p.id = m.product_id
  GROUP BY p.platform)
SELECT CAST(row_number() OVER (ORDER BY avg_opportunity_score DESC NULLS FIRST, platform ASC) AS INTEGER) AS rank,
       platform, total_products, avg_opportunity_score, high_opportunity_count
FROM agg
