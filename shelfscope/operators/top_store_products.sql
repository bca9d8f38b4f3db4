-- Catalogue captures of the first three stores listed per keyword.
WITH st AS (SELECT DISTINCT niche, position, store_name, url FROM stores),
kept AS (
  SELECT * FROM st QUALIFY row_number() OVER (PARTITION BY niche ORDER BY position, url) <= 3)
SELECT c.capture_id, k.niche, k.position, k.store_name, k.url AS store_url
FROM captures c JOIN kept k
  ON c.source = 'shopify' AND c.keyword = k.niche AND c.url = regexp_replace(k.url, '/$', '') || '/products.json'
QUALIFY row_number() OVER (PARTITION BY c.capture_id ORDER BY k.position, k.url) = 1
