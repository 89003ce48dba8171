-- Contracts with their latest-dated assignment rows.
WITH cur AS (
  SELECT c.contract_id, c.person_id, c.company_id, c.branch_id, c.end_at, a.start_at, a.department_code, a.position_code
  FROM hr_contract c JOIN hr_assignment a ON a.contract_id = c.contract_id
  WHERE a.start_at = (SELECT max(a2.start_at) FROM hr_assignment a2 WHERE a2.contract_id = c.contract_id)
) SELECT * FROM cur
