-- Active accounts without session activity in the 30 days before the snapshot.
WITH activity AS (
  SELECT user_id, created_at AS t FROM auth_tokens
  UNION ALL
  SELECT user_id, "at" FROM api_requests WHERE kind IN ('login', 'refresh', 'logout') AND user_id IS NOT NULL),
last AS (SELECT user_id, max(t) AS last_activity FROM activity WHERE t <= TIMESTAMP '2025-12-08 00:00:00' GROUP BY user_id)
SELECT u.id, u.username, l.last_activity
FROM dir_users u LEFT JOIN last l ON l.user_id = u.id
WHERE u.is_active AND (l.last_activity IS NULL OR l.last_activity < TIMESTAMP '2025-11-08 00:00:00')
