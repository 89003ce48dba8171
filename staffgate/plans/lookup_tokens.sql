-- Ledger row behind every presented token string.
WITH keys AS (SELECT cookie_access AS token FROM api_requests UNION SELECT cookie_refresh FROM api_requests
              UNION SELECT CASE WHEN strpos("authorization", ' ') > 0 AND lower(split_part("authorization", ' ', 1)) = 'bearer'
  THEN substr("authorization", strpos("authorization", ' ') + 1) END FROM api_requests)
SELECT k.token, t.id IS NOT NULL AS found, t.id, t.user_id, t.type, t.parent_token, t.revoked, t.consumed_at, t.expires_at
FROM keys k LEFT JOIN (SELECT t.* FROM auth_tokens t WHERE t.id = (SELECT min(t2.id) FROM auth_tokens t2 WHERE t2.token = t.token)) t ON t.token = k.token WHERE k.token IS NOT NULL
