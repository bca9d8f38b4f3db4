-- Competition level, the step's own score and the overall score's points, from the capped count.
WITH c AS (
  WITH s AS (
    WITH pr AS (
      SELECT id, COALESCE(list_filter(regexp_split_to_array(lower(title), '[^\pL\pN_]+'), lambda t: regexp_full_match(t, '[a-z]{3,}') AND NOT list_contains(['the', 'a', 'an', 'and', 'or', 'but', 'in', 'on', 'at', 'to', 'for', 'of', 'with', 'by', 'new', 'used'], t))[1:5], []) AS terms,
             lower(COALESCE(category, '')) AS pcat, lower(COALESCE(platform, '')) AS pplat
      FROM products)
    SELECT a.id AS probe_id, b.id AS candidate_id
    FROM pr a JOIN products b
      ON (len(a.terms) = 0 OR lower(b.title) LIKE '%' || array_to_string(a.terms, '%') || '%')
     AND (a.pcat = '' OR lower(b.category) = a.pcat)
     AND (a.pplat = '' OR lower(b.platform) <> a.pplat)
    WHERE NOT (len(a.terms) = 0 AND a.pcat = '' AND a.pplat = '')
  )
  SELECT p.id, least(100, count(s.candidate_id)) AS competitor_count FROM products p LEFT JOIN s ON p.id = s.probe_id GROUP BY p.id
)
SELECT id, competitor_count,
  CASE WHEN competitor_count >= 200 THEN 'Very High' WHEN competitor_count >= 50 THEN 'High'
       WHEN competitor_count >= 10 THEN 'Medium' ELSE 'Low' END AS competition_level,
  CASE WHEN competitor_count >= 200 THEN 2 WHEN competitor_count >= 50 THEN 4
       WHEN competitor_count >= 10 THEN 6 ELSE 8 END AS competition_score,
  CASE WHEN competitor_count >= 200 THEN 2 WHEN competitor_count >= 50 THEN 4
       WHEN competitor_count >= 10 THEN 6 ELSE 9 END AS competition_points
FROM c
