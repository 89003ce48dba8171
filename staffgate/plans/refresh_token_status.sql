-- Judgement of each refresh request.
WITH rs AS (
  SELECT r.seq, r."at", t.id AS token_id, t.user_id,
    CASE WHEN t.id IS NULL THEN 'not_found'
         WHEN coalesce(t.revoked, false) AND (t.consumed_at IS NULL OR t.consumed_at < r."at") THEN 'reuse'
         WHEN t.expires_at < r."at" THEN 'invalid' WHEN coalesce(t.revoked, false) THEN 'grace' ELSE 'valid' END AS status
  FROM (SELECT DISTINCT * FROM api_requests) r LEFT JOIN (SELECT t.* FROM auth_tokens t WHERE t.id = (SELECT min(t2.id) FROM auth_tokens t2 WHERE t2.token = t.token)) t ON t.token = r.cookie_refresh WHERE r.kind = 'refresh') SELECT seq, token_id, user_id, status FROM rs
