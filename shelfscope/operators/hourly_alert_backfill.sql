-- For every whole hour, the top 10 pairs a poll then would have alerted on.
WITH pairs AS (
  SELECT p.id AS product_id, p.title, p.platform, p.created_at AS pc, m.id AS metric_id, m.opportunity_score,
         m.ai_recommendation, m.created_at AS mc
  FROM products p JOIN product_metrics m ON p.id = m.product_id
  WHERE m.opportunity_score >= 8.00),
bounds AS (
  SELECT *,
    CASE WHEN date_trunc('hour', greatest(pc, mc)) = greatest(pc, mc) THEN greatest(pc, mc)
         ELSE date_trunc('hour', greatest(pc, mc)) + INTERVAL 1 HOUR END AS h_lo,
    date_trunc('hour', pc + INTERVAL 1 HOUR) AS h_hi
  FROM pairs),
polled AS (
  SELECT unnest(generate_series(h_lo, h_hi, INTERVAL 1 HOUR)) AS poll_time, * FROM bounds WHERE h_lo <= h_hi),
ranked AS (
  SELECT poll_time, CAST(row_number() OVER (PARTITION BY poll_time ORDER BY opportunity_score DESC, product_id,
                                            metric_id) AS INTEGER) AS rank,
         product_id, title, platform, opportunity_score, ai_recommendation
  FROM polled)
SELECT * FROM ranked WHERE rank <= 10
