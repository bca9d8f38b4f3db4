-- Run records with the sessions table's defaults (status 'active', created_at as_of) and length rules checked.
SELECT id, session_name, platforms, keywords_searched, products_found, opportunities_identified,
       COALESCE(status, 'active') AS status, COALESCE(created_at, TIMESTAMP '2027-01-01 00:00:00') AS created_at,
       completed_at,
       CASE WHEN id IS NULL THEN 'missing_id'
            WHEN length(session_name) > 100 OR length(status) > 20 THEN 'too_long' END AS reject_reason
FROM research_sessions
