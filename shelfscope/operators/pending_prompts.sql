-- Product and task pairs without a successful stored reply, with their failed attempts.
WITH pairs AS (
  SELECT p.id AS product_id, t.task FROM products p,
    (VALUES ('trend'), ('demand'), ('recommendation'), ('keywords')) t(task)),
stats AS (
  SELECT product_id, task, count(*) FILTER (WHERE response IS NOT NULL AND error IS NULL) AS ok,
         count(*) FILTER (WHERE error IS NOT NULL) AS failed
  FROM responses GROUP BY product_id, task)
SELECT pairs.product_id, pairs.task, COALESCE(stats.failed, 0) AS failed_attempts
FROM pairs LEFT JOIN stats ON pairs.product_id = stats.product_id AND pairs.task = stats.task
WHERE COALESCE(stats.ok, 0) = 0
