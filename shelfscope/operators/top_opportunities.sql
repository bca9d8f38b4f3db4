-- Top 20 product-days scoring 7.00 or more, by score, then product id, then metric id.
WITH ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY m.opportunity_score DESC, p.id ASC, m.id ASC) AS INTEGER) AS rank,
         p.title, p.platform, p.category, p.price, m.opportunity_score, m.ai_recommendation
  FROM products p JOIN product_metrics m ON p.id = m.product_id
  WHERE m.opportunity_score >= 7.00)
SELECT * FROM ranked WHERE rank <= 20
