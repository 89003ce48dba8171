-- Disabled accounts holding live tokens.
SELECT u.id, u.username, count(*) FILTER (WHERE t.type = 'refresh') AS live_refresh,
  count(*) FILTER (WHERE t.type = 'access') AS live_access, max(t.expires_at) AS latest_expiry
FROM dir_users u JOIN auth_tokens t ON t.user_id = u.id
WHERE u.is_active = false AND NOT coalesce(t.revoked, false) AND t.expires_at > TIMESTAMP '2025-12-08 00:00:00' GROUP BY u.id, u.username
