-- Top 15 categories with at least 3 product-days, by mean trend then mean score (NULL first), then name.
WITH agg AS (
  SELECT p.category, count(*) AS product_count,
         sum(m.trend_score)::DOUBLE / count(m.trend_score) AS avg_trend_score,
         sum(m.opportunity_score)::DOUBLE / count(m.opportunity_score) AS avg_opportunity_score
  FROM products p JOIN product_metrics m ON p.id = m.product_id
  WHERE p.category IS NOT NULL AND p.category <> ''
  GROUP BY p.category HAVING count(*) >= 3),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY avg_trend_score DESC NULLS FIRST, avg_opportunity_score DESC NULLS FIRST,
                                 category ASC) AS INTEGER) AS rank, *
  FROM agg)
SELECT rank, category, product_count, avg_trend_score, avg_opportunity_score FROM ranked WHERE rank <= 15
