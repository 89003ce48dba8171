-- Token pairs appended for logged logins (ids open).
WITH l AS (SELECT seq, user_id, date_trunc('second', "at") AS c, new_access, new_refresh FROM (SELECT DISTINCT * FROM api_requests)
           WHERE kind = 'login' AND user_id IS NOT NULL AND new_access IS NOT NULL AND new_refresh IS NOT NULL)
SELECT seq, 'refresh' AS type, CAST(NULL AS BIGINT) AS id, user_id, new_refresh AS token, '' AS parent_token, false AS revoked, CAST(NULL AS TIMESTAMP) AS consumed_at,
  c + INTERVAL 7 DAY AS expires_at, c AS created_at, c AS updated_at FROM l
UNION ALL
SELECT seq, 'access', NULL, user_id, new_access, new_refresh, false, NULL, c + INTERVAL 30 MINUTE, c, c FROM l
