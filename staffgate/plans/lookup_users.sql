-- Token subjects resolved to one active account by tax id.
WITH parts AS (SELECT split_part(token, '.', 2) AS p FROM auth_tokens),
dec AS (SELECT TRY(decode(from_base64(rpad(replace(replace(p, '-', '+'), '_', '/'), CAST(ceil(length(p) / 4.0) * 4 AS INTEGER), '=')))) AS js
        FROM parts WHERE regexp_full_match(p, '[A-Za-z0-9_-]*')),
subs AS (SELECT DISTINCT json_extract_string(js, '$.sub') AS sub FROM dec
         WHERE TRY(json_type(js)) = 'OBJECT' AND json_type(js, '$.sub') = 'VARCHAR')
SELECT s.sub, u.id IS NOT NULL AS found, u.id, u.username FROM subs s
LEFT JOIN dir_users u ON u.id = (SELECT min(a.id) FROM dir_users a WHERE a.is_active AND lower(strip_accents(rtrim(a.cpf_cnpj))) = lower(strip_accents(rtrim(s.sub))))
