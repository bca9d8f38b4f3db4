-- One poll at 2027-01-01 00:00: a single alert row listing up to 10 recent high opportunities, or no row.
WITH r AS (
  SELECT * FROM (
    SELECT row_number() OVER (ORDER BY m.opportunity_score DESC, p.id, m.id) AS rank,
           p.title, p.platform, m.opportunity_score, m.ai_recommendation
    FROM products p JOIN product_metrics m ON p.id = m.product_id
    WHERE p.created_at BETWEEN TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 1 HOUR AND TIMESTAMP '2027-01-01 00:00:00'
      AND m.created_at <= TIMESTAMP '2027-01-01 00:00:00' AND m.opportunity_score >= 8.00)
  WHERE rank <= 10)
SELECT 'high_opportunity' AS alert_type, TIMESTAMP '2027-01-01 00:00:00' AS alert_time,
       count(*)::INTEGER AS opportunities_found,
       list(struct_pack(title := title, platform := platform, opportunity_score := opportunity_score,
                        ai_recommendation := ai_recommendation) ORDER BY rank) AS products
FROM r
HAVING count(*) > 0
