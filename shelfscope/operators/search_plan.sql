-- Keywords, then the single empty category, then platforms, numbered in that nesting order per run.
SELECT s.id AS run_id, CAST(k.i AS INTEGER) AS keyword_pos, s.keywords_searched[k.i] AS keyword,
       1 AS category_pos, '' AS category, CAST(pl.j AS INTEGER) AS platform_pos, s.platforms[pl.j] AS platform,
       CAST((k.i - 1) * len(s.platforms) + pl.j AS INTEGER) AS search_order
FROM research_sessions s,
     LATERAL (SELECT unnest(range(1, len(s.keywords_searched) + 1)) AS i) k,
     LATERAL (SELECT unnest(range(1, len(s.platforms) + 1)) AS j) pl
