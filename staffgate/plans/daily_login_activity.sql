-- Logins per day and unit with distinct users.
SELECT CAST(r."at" AS DATE) AS day, u.unit, count(*) AS logins, count(DISTINCT r.user_id) AS users
FROM (SELECT DISTINCT * FROM api_requests) r LEFT JOIN dir_users u ON u.id = r.user_id
WHERE r.kind = 'login' AND r.user_id IS NOT NULL GROUP BY 1, 2
