-- Ledger rows after rotation patches.
WITH p AS (SELECT seq, "at", cookie_refresh AS token FROM (SELECT DISTINCT * FROM api_requests) WHERE kind = 'refresh' AND cookie_refresh IS NOT NULL),
w AS (SELECT token, arg_max("at", seq) AS at_w FROM p GROUP BY token)
SELECT a.id, true AS revoked, w.at_w + INTERVAL 30 SECOND AS consumed_at, a.expires_at, w.at_w AS updated_at
FROM auth_tokens a JOIN w ON w.token = a.token
