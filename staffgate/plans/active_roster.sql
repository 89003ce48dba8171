-- Current staff rows as the sync consumes them.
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
) SELECT * FROM roster
