-- The market report as one row: top 20 product-days, platform performance, top 15 categories and a summary.
WITH scored AS (
  SELECT p.id AS product_id, p.title, p.platform, p.category, p.price, m.id AS metric_id, m.trend_score, m.opportunity_score, m.ai_recommendation
  FROM products p JOIN product_metrics m ON p.id = m.product_id),
top AS (
  SELECT * FROM (
    SELECT row_number() OVER (ORDER BY opportunity_score DESC, product_id, metric_id) AS rank, *
    FROM scored WHERE opportunity_score >= 7.00) WHERE rank <= 20),
plat AS (
  SELECT row_number() OVER (ORDER BY avg_opportunity_score DESC NULLS FIRST, platform) AS rank, *
  FROM (SELECT platform, count(*) AS total_products,
               sum(opportunity_score)::DOUBLE / count(opportunity_score) AS avg_opportunity_score,
               count(*) FILTER (WHERE opportunity_score >= 7.00) AS high_opportunity_count
        FROM scored GROUP BY platform)),
cats AS (
  SELECT * FROM (
    SELECT row_number() OVER (ORDER BY avg_trend_score DESC NULLS FIRST, avg_opportunity_score DESC NULLS FIRST,
                              category) AS rank, *
    FROM (SELECT category, count(*) AS product_count,
                 sum(trend_score)::DOUBLE / count(trend_score) AS avg_trend_score,
                 sum(opportunity_score)::DOUBLE / count(opportunity_score) AS avg_opportunity_score
          FROM scored WHERE category IS NOT NULL AND category <> '' GROUP BY category HAVING count(*) >= 3))
  WHERE rank <= 15)
SELECT TIMESTAMP '2027-01-01 00:00:00' AS report_generated,
  COALESCE((SELECT list(struct_pack(title := title, platform := platform, category := category, price := price,
                                    opportunity_score := opportunity_score, ai_recommendation := ai_recommendation)
                        ORDER BY rank) FROM top), []) AS top_opportunities,
  COALESCE((SELECT list(struct_pack(platform := platform, total_products := total_products,
                                    avg_opportunity_score := avg_opportunity_score,
                                    high_opportunity_count := high_opportunity_count) ORDER BY rank) FROM plat), [])
    AS platform_performance,
  COALESCE((SELECT list(struct_pack(category := category, product_count := product_count,
                                    avg_trend_score := avg_trend_score, avg_opportunity_score := avg_opportunity_score)
                        ORDER BY rank) FROM cats), []) AS trending_categories,
  (SELECT count(*) FROM top)::INTEGER AS total_high_opportunities,
  COALESCE((SELECT platform FROM plat WHERE rank = 1), 'N/A') AS best_performing_platform,
  COALESCE((SELECT category FROM cats WHERE rank = 1), 'N/A') AS top_trending_category
