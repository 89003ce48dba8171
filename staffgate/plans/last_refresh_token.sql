-- Each user's newest refresh token.
SELECT user_id, id, token, parent_token, revoked, consumed_at, expires_at, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) AS rn FROM auth_tokens WHERE type = 'refresh')
WHERE rn = 1
