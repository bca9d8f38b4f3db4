-- Full analysis of every product: signals from the latest replies, competitors over the whole catalogue, exact weighted score.
WITH pr AS (
  SELECT id, COALESCE(list_filter(regexp_split_to_array(lower(title), '[^\pL\pN_]+'), lambda t: regexp_full_match(t, '[a-z]{3,}') AND NOT list_contains(['the', 'a', 'an', 'and', 'or', 'but', 'in', 'on', 'at', 'to', 'for', 'of', 'with', 'by', 'new', 'used'], t))[1:5], []) AS terms,
         lower(COALESCE(category, '')) AS pcat, lower(COALESCE(platform, '')) AS pplat
  FROM products),
pairs AS (
SELECT a.id AS probe_id, b.id AS candidate_id
FROM pr a JOIN products b
  ON (len(a.terms) = 0 OR lower(b.title) LIKE '%' || array_to_string(a.terms, '%') || '%')
 AND (a.pcat = '' OR lower(b.category) = a.pcat)
 AND (a.pplat = '' OR lower(b.platform) <> a.pplat)
WHERE NOT (len(a.terms) = 0 AND a.pcat = '' AND a.pplat = '')),
counts AS (SELECT p.id, least(100, count(s.candidate_id)) AS n FROM products p LEFT JOIN pairs s ON p.id = s.probe_id GROUP BY p.id),
rep AS (
  SELECT product_id, task, response FROM responses
  WHERE task IN ('trend', 'demand', 'recommendation') AND response IS NOT NULL AND error IS NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, task ORDER BY answered_at DESC, prompt_hash DESC) = 1),
parsed AS (
  SELECT product_id, task, response, digits, TRY_CAST(digits AS DOUBLE) AS v
  FROM (SELECT product_id, task, response, CASE WHEN regexp_matches(lower(response), 'score[:\s]+(\d+(?:\.\d+)?)') THEN regexp_extract(lower(response), 'score[:\s]+(\d+(?:\.\d+)?)', 1)
            WHEN regexp_matches(lower(response), '(\d+(?:\.\d+)?)[/\s]*(?:out of |/)?\s*10') THEN regexp_extract(lower(response), '(\d+(?:\.\d+)?)[/\s]*(?:out of |/)?\s*10', 1)
            WHEN regexp_matches(lower(response), 'rating[:\s]+(\d+(?:\.\d+)?)') THEN regexp_extract(lower(response), 'rating[:\s]+(\d+(?:\.\d+)?)', 1) END AS digits FROM rep)),
signal AS (
  SELECT product_id, task, response,
         CASE WHEN v IS NULL THEN 5 WHEN v >= 10 THEN 10 WHEN v <= 1 THEN 1
              ELSE TRY_CAST(digits AS DECIMAL(38, 10)) END::DECIMAL(38, 10) AS s
  FROM parsed),
x AS (
  SELECT p.id, p.title, p.platform, p.created_at,
    COALESCE(t.s, 5)::DECIMAL(38, 10) AS trend,
    least(10, greatest(1, COALESCE(d.s, 5)
      + CASE WHEN p.sales_count > 1000 THEN 1.5 WHEN p.sales_count > 100 THEN 1.0 ELSE 0 END
      + CASE WHEN p.review_count > 500 THEN 1.0 ELSE 0 END))::DECIMAL(38, 10) AS demand,
    least(10, CASE WHEN COALESCE(p.price, 0) * mg.margin > 50 THEN 9 WHEN COALESCE(p.price, 0) * mg.margin > 25 THEN 7
                   WHEN COALESCE(p.price, 0) * mg.margin > 10 THEN 5 WHEN COALESCE(p.price, 0) * mg.margin > 5 THEN 3
                   ELSE 2 END
              + CASE WHEN p.sales_count > 100 THEN 1.5 WHEN p.sales_count > 50 THEN 1.0 ELSE 0 END)::DECIMAL(38, 10)
      AS profit,
    c.n,
    CASE WHEN c.n >= 200 THEN 'Very High' WHEN c.n >= 50 THEN 'High' WHEN c.n >= 10 THEN 'Medium' ELSE 'Low' END
      AS competition_level,
    CASE WHEN c.n >= 200 THEN 2 WHEN c.n >= 50 THEN 4 WHEN c.n >= 10 THEN 6 ELSE 9 END AS points,
    r.response AS ai_recommendation
  FROM products p
  JOIN (SELECT id, CASE lower(platform) WHEN 'ebay' THEN 0.25 WHEN 'amazon' THEN 0.15 WHEN 'etsy' THEN 0.35
                                        WHEN 'shopify' THEN 0.45 ELSE 0.25 END::DECIMAL(3, 2) AS margin
        FROM products) mg ON mg.id = p.id
  JOIN counts c ON c.id = p.id
  LEFT JOIN signal t ON t.product_id = p.id AND t.task = 'trend'
  LEFT JOIN signal d ON d.product_id = p.id AND d.task = 'demand'
  LEFT JOIN signal r ON r.product_id = p.id AND r.task = 'recommendation'),
analysis AS (
  SELECT *, round(0.25 * trend + 0.30 * profit + 0.30 * demand + 0.15 * points, 2)::DECIMAL(5, 2) AS opportunity_score
  FROM x)
SELECT id, round(trend, 2)::DECIMAL(5, 2) AS trend_score, competition_level,
       round(profit, 2)::DECIMAL(5, 2) AS profit_potential, round(demand, 2)::DECIMAL(5, 2) AS market_demand,
       0::DECIMAL(5, 2) AS keyword_difficulty, ai_recommendation, opportunity_score,
       []::VARCHAR[] AS risk_factors, []::VARCHAR[] AS success_indicators
FROM analysis
