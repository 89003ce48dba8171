-- Cleaned tax id of every person row.
SELECT person_id, tax_id, regexp_replace(replace(replace(replace(tax_id, '.', ''), '/', ''), '-', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS cleaned FROM hr_person
