-- Outcome of each logged token rotation.
SELECT r.seq, r.user_id,
  CASE WHEN r.cookie_access IS NULL OR r.cookie_refresh IS NULL OR r.new_access IS NULL OR r.new_refresh IS NULL THEN 'missing_token'
       WHEN t.id IS NULL THEN 'not_found'
       WHEN coalesce(t.revoked, false) AND (t.consumed_at IS NULL OR t.consumed_at < r."at") THEN 'reuse'
       WHEN t.expires_at < r."at" THEN 'invalid'
       WHEN t.user_id IS DISTINCT FROM r.user_id THEN 'owner_mismatch'
       WHEN NOT EXISTS (SELECT 1 FROM dir_users u WHERE u.id = r.user_id AND u.is_active) THEN 'unknown_user'
       ELSE 'accepted' END AS outcome
FROM (SELECT DISTINCT * FROM api_requests) r LEFT JOIN (SELECT t.* FROM auth_tokens t WHERE t.id = (SELECT min(t2.id) FROM auth_tokens t2 WHERE t2.token = t.token)) t ON t.token = r.cookie_refresh WHERE r.kind = 'refresh'
