-- Platform margin, estimated profit and the bucketed profit score with its sales boost.
WITH m AS (
  SELECT id, sales_count,
    CASE lower(platform) WHEN 'ebay' THEN 0.25 WHEN 'amazon' THEN 0.15 WHEN 'etsy' THEN 0.35
                         WHEN 'shopify' THEN 0.45 ELSE 0.25 END::DECIMAL(3,2) AS margin,
    COALESCE(price, 0) * (CASE lower(platform) WHEN 'ebay' THEN 0.25 WHEN 'amazon' THEN 0.15 WHEN 'etsy' THEN 0.35
                         WHEN 'shopify' THEN 0.45 ELSE 0.25 END::DECIMAL(3,2)) AS profit
  FROM products),
s AS (
  SELECT *, CASE WHEN profit > 50 THEN 9 WHEN profit > 25 THEN 7 WHEN profit > 10 THEN 5 WHEN profit > 5 THEN 3
                 ELSE 2 END::DECIMAL(4,1) AS base FROM m)
SELECT id, margin::DOUBLE AS estimated_margin, profit::DOUBLE AS estimated_profit,
       least(10, base + CASE WHEN sales_count > 100 THEN 1.5 WHEN sales_count > 50 THEN 1.0 ELSE 0 END)::DOUBLE
         AS profit_score
FROM s
