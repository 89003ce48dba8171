-- Share of active accounts a sync would disable (guard off).
WITH reg AS (
  SELECT p.* FROM hr_person p
  WHERE p.person_id = (SELECT max(p2.person_id) FROM hr_person p2 WHERE p2.tax_id IS NOT DISTINCT FROM p.tax_id)
), con AS (
  SELECT c.* FROM hr_contract c
  WHERE c.contract_id = (SELECT max(c2.contract_id) FROM hr_contract c2 WHERE c2.person_id = c.person_id)
), leavers AS (
  SELECT reg.tax_id AS username, false AS is_active, reg.person_id
  FROM reg JOIN con ON con.person_id = reg.person_id
  WHERE reg.blocked <> 'S' AND reg.person_class = 21 AND con.end_at > TIMESTAMP '2025-12-01 00:00:00'
    AND con.company_id IN (SELECT company_id FROM hr_company) AND con.company_id <> 21
), lnames AS (SELECT DISTINCT regexp_replace(replace(replace(replace(username, '.', ''), '/', ''), '-', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS username FROM leavers), dis AS (SELECT u.id, u.username, u.unit FROM dir_users u WHERE u.is_active AND u.username IN (SELECT username FROM lnames))
SELECT a.n AS active_users, d.n AS to_disable, CASE WHEN a.n > 0 THEN d.n / a.n END AS fraction, false AS exceeds
FROM (SELECT count(*) AS n FROM dir_users WHERE is_active) a, (SELECT count(*) AS n FROM dis) d
