-- Accounts to create, update or disable.
WITH reg AS (
  SELECT p.* FROM hr_person p
  WHERE p.person_id = (SELECT max(p2.person_id) FROM hr_person p2 WHERE p2.tax_id IS NOT DISTINCT FROM p.tax_id)
), con AS (
  SELECT c.* FROM hr_contract c
  WHERE c.contract_id = (SELECT max(c2.contract_id) FROM hr_contract c2 WHERE c2.person_id = c.person_id)
), cur AS (
  SELECT c.contract_id, c.person_id, c.company_id, c.branch_id, c.end_at, a.start_at, a.department_code, a.position_code
  FROM hr_contract c JOIN hr_assignment a ON a.contract_id = c.contract_id
  WHERE a.start_at = (SELECT max(a2.start_at) FROM hr_assignment a2 WHERE a2.contract_id = c.contract_id)
), roster AS (
  SELECT reg.tax_id AS username, reg.full_name, reg.state_id, con.registration_number,
    coalesce(CASE WHEN con.branch_id = 0 THEN co.company_abbr ELSE br.branch_abbr END, '') || '-' || CAST(cur.position_code AS VARCHAR) AS job,
    dg.department_code AS department,
    coalesce(br.branch_abbr, co.company_abbr) AS unit, reg.person_id
  FROM reg JOIN con ON con.person_id = reg.person_id
  JOIN cur ON cur.contract_id = con.contract_id
  JOIN hr_job_title jt ON jt.scope = 'E' AND jt.org_ref = con.branch_id * 1000000 + con.company_id AND jt.position_code = cur.position_code
  JOIN hr_company co ON co.company_id = con.company_id
  LEFT JOIN hr_branch br ON br.branch_id = con.branch_id
  LEFT JOIN (SELECT DISTINCT department_code FROM hr_department WHERE scope = 'G') dg ON dg.department_code = cur.department_code
  WHERE co.company_id <> 21 AND reg.blocked <> 'S' AND reg.person_class IS NOT NULL
    AND reg.tax_id <> '' AND left(reg.tax_id, 1) <> ' ' AND reg.full_name <> '' AND left(reg.full_name, 1) <> ' '
    AND (reg.person_class <> 21 OR con.end_at < TIMESTAMP '1900-01-02 00:00:00')
), leavers AS (
  SELECT reg.tax_id AS username, false AS is_active, reg.person_id
  FROM reg JOIN con ON con.person_id = reg.person_id
  WHERE reg.blocked <> 'S' AND reg.person_class = 21 AND con.end_at > TIMESTAMP '2025-12-01 00:00:00'
    AND con.company_id IN (SELECT company_id FROM hr_company) AND con.company_id <> 21
), norm AS (
  SELECT coalesce(CAST(username AS VARCHAR), '') AS username, coalesce(full_name, '') AS full_name,
    coalesce(job, '') AS job, coalesce(CAST(department AS VARCHAR), '') AS department, coalesce(unit, '') AS unit,
    registration_number, person_id
  FROM roster
), ded AS (
  SELECT username, full_name, job, department, unit, registration_number, person_id FROM (
    SELECT regexp_replace(replace(replace(replace(username, '.', ''), '/', ''), '-', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS username, full_name, job, department, unit, registration_number, person_id,
      row_number() OVER (PARTITION BY regexp_replace(replace(replace(replace(username, '.', ''), '/', ''), '-', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') ORDER BY person_id DESC, job COLLATE "binary" DESC, department COLLATE "binary" DESC) AS rn
    FROM norm) WHERE rn = 1
), lnames AS (SELECT DISTINCT regexp_replace(replace(replace(replace(username, '.', ''), '/', ''), '-', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS username FROM leavers), newu AS (SELECT d.* FROM ded d WHERE NOT EXISTS (SELECT 1 FROM dir_users u WHERE u.username = d.username)), chg AS (
  SELECT u.id, d.username, d.full_name, d.job, d.department, d.unit, d.registration_number, u.is_active
  FROM ded d JOIN dir_users u ON u.username = d.username
  WHERE d.full_name <> coalesce(u.full_name, '') OR d.job <> coalesce(u.job, '')
     OR d.department <> coalesce(u.branche, '') OR d.unit <> coalesce(u.unit, '')
), dis AS (SELECT u.id, u.username, u.unit FROM dir_users u WHERE u.is_active AND u.username IN (SELECT username FROM lnames))
SELECT 'new' AS action, username, CAST(NULL AS BIGINT) AS id, full_name, job, department, unit, registration_number, true AS is_active FROM newu
UNION ALL SELECT 'changed', username, id, full_name, job, department, unit, registration_number, is_active FROM chg
UNION ALL SELECT 'disabled', username, id, NULL, NULL, NULL, NULL, NULL, false FROM dis
