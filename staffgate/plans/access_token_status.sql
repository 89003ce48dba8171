-- Judgement of each token-validation request.
WITH r AS (SELECT seq, "at", coalesce(cookie_access, CASE WHEN strpos("authorization", ' ') > 0 AND lower(split_part("authorization", ' ', 1)) = 'bearer'
  THEN substr("authorization", strpos("authorization", ' ') + 1) END) AS token FROM (SELECT DISTINCT * FROM api_requests) WHERE kind = 'validate')
SELECT r.seq, t.id AS token_id,
  CASE WHEN t.id IS NULL THEN 'not_found' WHEN t.type <> 'access' THEN 'wrong_type' WHEN t.revoked THEN 'revoked'
       WHEN t.expires_at < r."at" THEN 'expired' ELSE 'valid' END AS status
FROM r LEFT JOIN (SELECT t.* FROM auth_tokens t WHERE t.id = (SELECT min(t2.id) FROM auth_tokens t2 WHERE t2.token = t.token)) t ON t.token = r.token
