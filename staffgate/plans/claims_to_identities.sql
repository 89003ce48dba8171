-- Identities of logged claim documents.
WITH r AS (SELECT seq, body, coalesce(TRY(json_type(body)) = 'OBJECT', false) AS ok FROM (SELECT DISTINCT * FROM api_requests) WHERE kind = 'sso'),
x AS (SELECT seq, ok, CASE WHEN ok THEN coalesce(CASE WHEN json_type(body, '$.oid') = 'VARCHAR' AND length(json_extract_string(body, '$.oid')) > 0 THEN json_extract_string(body, '$.oid') END, CASE WHEN json_type(body, '$.sub') = 'VARCHAR' AND length(json_extract_string(body, '$.sub')) > 0 THEN json_extract_string(body, '$.sub') END) END AS oid,
        CASE WHEN ok THEN coalesce(CASE WHEN json_type(body, '$.email') = 'VARCHAR' AND length(json_extract_string(body, '$.email')) > 0 THEN json_extract_string(body, '$.email') END, CASE WHEN json_type(body, '$.preferred_username') = 'VARCHAR' AND length(json_extract_string(body, '$.preferred_username')) > 0 THEN json_extract_string(body, '$.preferred_username') END, CASE WHEN json_type(body, '$.upn') = 'VARCHAR' AND length(json_extract_string(body, '$.upn')) > 0 THEN json_extract_string(body, '$.upn') END) END AS email,
        CASE WHEN ok THEN json_extract_string(body, '$.name') END AS name,
        CASE WHEN ok THEN json_extract_string(body, '$.given_name') END AS given_name,
        CASE WHEN ok THEN json_extract_string(body, '$.family_name') END AS family_name,
        CASE WHEN ok THEN json_extract_string(body, '$.preferred_username') END AS preferred_username,
        CASE WHEN ok THEN json_extract_string(body, '$.tid') END AS tenant_id,
        coalesce(CASE WHEN ok AND json_type(body, '$.roles') = 'ARRAY' THEN CAST(json_extract(body, '$.roles') AS VARCHAR[]) END, []) AS roles
      FROM r)
SELECT seq, oid, email, name, given_name, family_name, preferred_username, tenant_id, roles,
  CASE WHEN NOT ok THEN 'malformed' WHEN oid IS NULL THEN 'no_id' WHEN email IS NULL THEN 'no_email' END AS reason FROM x
