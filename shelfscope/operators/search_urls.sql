-- The address each planned search fetches: a form-encoded sold-listings search, a keyword search, or NULL.
WITH plan AS (
  SELECT s.id AS run_id, CAST(k.i AS INTEGER) AS keyword_pos, s.keywords_searched[k.i] AS keyword,
         1 AS category_pos, '' AS category, CAST(pl.j AS INTEGER) AS platform_pos, s.platforms[pl.j] AS platform,
         CAST((k.i - 1) * len(s.platforms) + pl.j AS INTEGER) AS search_order
  FROM research_sessions s,
       LATERAL (SELECT unnest(range(1, len(s.keywords_searched) + 1)) AS i) k,
       LATERAL (SELECT unnest(range(1, len(s.platforms) + 1)) AS j) pl
)
SELECT run_id, search_order, platform, keyword,
  CASE WHEN platform = 'ebay'
         THEN 'https://www.auction-site.example/sch/i.html?_nkw=' || replace(url_encode(keyword), '%20', '+')
              || '&_sop=12&LH_Sold=1&LH_Complete=1'
       WHEN platform = 'etsy' THEN 'https://www.craft-market.example/search?q=' || replace(keyword, ' ', '%20')
  END AS url
FROM plan
