-- Job and unit labels per distinct contract and position of current assignments.
WITH cur AS (
  SELECT c.contract_id, c.person_id, c.company_id, c.branch_id, c.end_at, a.start_at, a.department_code, a.position_code
  FROM hr_contract c JOIN hr_assignment a ON a.contract_id = c.contract_id
  WHERE a.start_at = (SELECT max(a2.start_at) FROM hr_assignment a2 WHERE a2.contract_id = c.contract_id)
)
SELECT DISTINCT cur.contract_id, cur.position_code,
  coalesce(CASE WHEN cur.branch_id = 0 THEN co.company_abbr ELSE br.branch_abbr END, '') || '-' || CAST(cur.position_code AS VARCHAR) AS job,
  coalesce(br.branch_abbr, co.company_abbr) AS unit
FROM cur LEFT JOIN hr_company co ON co.company_id = cur.company_id LEFT JOIN hr_branch br ON br.branch_id = cur.branch_id
