-- What one poll at 2027-01-01 00:00 sees: products created in the last hour with a score of 8.00 or more.
WITH ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY m.opportunity_score DESC, p.id ASC, m.id ASC) AS INTEGER) AS rank,
         p.title, p.platform, m.opportunity_score, m.ai_recommendation
  FROM products p JOIN product_metrics m ON p.id = m.product_id
  WHERE p.created_at BETWEEN TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 1 HOUR AND TIMESTAMP '2027-01-01 00:00:00'
    AND m.created_at <= TIMESTAMP '2027-01-01 00:00:00' AND m.opportunity_score >= 8.00)
SELECT * FROM ranked WHERE rank <= 10
