-- One row per request with whether its body fits its kind.
WITH r AS (SELECT *, coalesce(TRY(json_type(body)) = 'OBJECT', false) AS obj FROM (SELECT DISTINCT * FROM api_requests))
SELECT seq, "at", logged_at, kind, user_id,
  coalesce(CASE WHEN kind IN ('login', 'refresh', 'logout', 'api', 'validate') THEN body IS NULL
       WHEN kind IN ('sso', 'user_create') THEN obj
       WHEN kind IN ('user_patch', 'user_delete') THEN obj AND json_type(body, '$.id') IN ('BIGINT', 'UBIGINT')
       WHEN kind = 'password_reset' THEN obj AND (json_type(body, '$.hashed_password') IS NOT NULL AND json_type(body, '$.hashed_password') <> 'NULL') AND ((json_type(body, '$.id') IS NOT NULL AND json_type(body, '$.id') <> 'NULL') OR (json_type(body, '$.email') IS NOT NULL AND json_type(body, '$.email') <> 'NULL'))
       ELSE false END, false) AS body_ok
FROM r
