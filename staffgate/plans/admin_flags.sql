-- Whether each cleaned source tax id is an active manager account.
WITH keys AS (SELECT DISTINCT regexp_replace(replace(replace(replace(tax_id, '.', ''), '/', ''), '-', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS tax_id FROM hr_person WHERE length(regexp_replace(replace(replace(replace(tax_id, '.', ''), '/', ''), '-', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) > 0)
SELECT k.tax_id, coalesce(u.manager = 1, false) AS is_admin FROM keys k
LEFT JOIN dir_users u ON u.id = (SELECT min(a.id) FROM dir_users a WHERE a.is_active AND lower(strip_accents(rtrim(a.cpf_cnpj))) = lower(strip_accents(rtrim(k.tax_id))))
