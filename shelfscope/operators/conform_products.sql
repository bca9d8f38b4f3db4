-- Catalogue audit: the first failing rule per row, else NULL.
SELECT p.id, p.title, p.platform,
  CASE WHEN p.title IS NULL THEN 'missing_title'
       WHEN p.platform IS NULL THEN 'missing_platform'
       WHEN length(p.title) > 500 OR length(p.platform) > 50 OR length(p.category) > 100 OR length(p.currency) > 10
         THEN 'too_long'
       WHEN EXISTS (SELECT 1 FROM products q WHERE q.title = p.title AND q.platform = p.platform AND q.id < p.id)
         THEN 'duplicate_key' END AS reject_reason
FROM products p
