-- Ledger rows revoked by logged logouts.
WITH req AS (SELECT cookie_refresh AS token, "at" FROM (SELECT DISTINCT * FROM api_requests) WHERE kind = 'logout'
             UNION ALL SELECT cookie_access, "at" FROM (SELECT DISTINCT * FROM api_requests) WHERE kind = 'logout'),
last AS (SELECT token, max("at") AS t FROM req WHERE token IS NOT NULL GROUP BY token)
SELECT a.id, true AS revoked, l.t + INTERVAL 30 SECOND AS consumed_at, l.t AS updated_at FROM auth_tokens a JOIN last l ON l.token = a.token
