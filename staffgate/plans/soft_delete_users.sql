-- Outcome of each deletion request.
WITH r AS (SELECT seq, CASE WHEN json_type(body, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(body, '$.id') AS BIGINT) END AS id
           FROM (SELECT DISTINCT * FROM api_requests) WHERE kind = 'user_delete')
SELECT r.seq, r.id, CASE WHEN EXISTS (SELECT 1 FROM dir_users u WHERE u.id = r.id AND u.is_active) THEN 'deleted' ELSE 'not_found' END AS outcome FROM r
