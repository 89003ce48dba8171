-- Current assignments with title, department, company and branch.
WITH cur AS (
  SELECT c.contract_id, c.person_id, c.company_id, c.branch_id, c.end_at, a.start_at, a.department_code, a.position_code
  FROM hr_contract c JOIN hr_assignment a ON a.contract_id = c.contract_id
  WHERE a.start_at = (SELECT max(a2.start_at) FROM hr_assignment a2 WHERE a2.contract_id = c.contract_id)
)
SELECT cur.contract_id, cur.position_code, jt.name AS title_name, dg.department_code, dg.name AS department_name,
  co.company_id, co.company_abbr, cur.branch_id, br.branch_abbr
FROM cur JOIN hr_job_title jt ON jt.scope = 'E' AND jt.org_ref = cur.branch_id * 1000000 + cur.company_id AND jt.position_code = cur.position_code
JOIN hr_company co ON co.company_id = cur.company_id
LEFT JOIN hr_branch br ON br.branch_id = cur.branch_id
LEFT JOIN (SELECT department_code, name FROM hr_department WHERE scope = 'G') dg ON dg.department_code = cur.department_code
