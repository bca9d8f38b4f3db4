-- The 20 products whose score rose most between their two newest metrics rows (ties to the smaller id).
WITH ordered AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY date_analyzed DESC, created_at DESC, id DESC) AS rn
  FROM product_metrics WHERE product_id IS NOT NULL),
moved AS (
  SELECT n.product_id, n.opportunity_score, p.opportunity_score AS previous_score, n.date_analyzed,
         p.date_analyzed AS previous_date, CAST(n.opportunity_score - p.opportunity_score AS DECIMAL(6, 2)) AS change
  FROM ordered n JOIN ordered p ON n.product_id = p.product_id AND n.rn = 1 AND p.rn = 2
  WHERE n.opportunity_score IS NOT NULL AND p.opportunity_score IS NOT NULL),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY m.change DESC, m.product_id) AS INTEGER) AS rank, m.product_id, pr.title,
         pr.platform, m.previous_date, m.previous_score, m.date_analyzed, m.opportunity_score, m.change
  FROM moved m JOIN products pr ON pr.id = m.product_id)
SELECT * FROM ranked WHERE rank <= 20
