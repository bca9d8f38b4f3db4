-- The history replayed as upserts on (product_id, date_analyzed): identity from the earliest row, values from the latest.
WITH r AS (SELECT *, CASE WHEN product_id IS NULL THEN id END AS solo FROM product_metrics),
e AS (
  SELECT *,
    row_number() OVER (PARTITION BY product_id, date_analyzed, solo ORDER BY created_at, id) AS rn_first,
    row_number() OVER (PARTITION BY product_id, date_analyzed, solo ORDER BY created_at DESC, id DESC) AS rn_last
  FROM r)
SELECT f.id, f.product_id, f.date_analyzed, l.trend_score, l.competition_level, l.profit_potential,
       l.market_demand, f.keyword_difficulty, l.ai_recommendation, l.opportunity_score, f.created_at
FROM e f JOIN e l
  ON f.product_id IS NOT DISTINCT FROM l.product_id AND f.date_analyzed IS NOT DISTINCT FROM l.date_analyzed
 AND f.solo IS NOT DISTINCT FROM l.solo AND l.rn_last = 1
WHERE f.rn_first = 1
