-- Outcome of each credential reset.
WITH r AS (SELECT seq, json_extract_string(body, '$.email') AS email,
             CASE WHEN json_type(body, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(body, '$.id') AS BIGINT) END AS bid,
             json_type(body, '$.id') IS NOT NULL AND json_type(body, '$.id') <> 'NULL' AS has_id
           FROM (SELECT DISTINCT * FROM api_requests) WHERE kind = 'password_reset'),
t AS (SELECT seq, CASE WHEN has_id THEN (SELECT u.id FROM dir_users u WHERE u.id = r.bid AND u.is_active)
                       ELSE (SELECT min(u.id) FROM dir_users u WHERE u.is_active AND lower(strip_accents(rtrim(u.email))) = lower(strip_accents(rtrim(r.email)))) END AS user_id FROM r)
SELECT seq, user_id, CASE WHEN user_id IS NULL THEN 'not_found'
  WHEN seq = max(seq) OVER (PARTITION BY user_id) THEN 'applied' ELSE 'superseded' END AS outcome FROM t
