-- Each person's contract with the highest contract id.
WITH con AS (
  SELECT c.* FROM hr_contract c
  WHERE c.contract_id = (SELECT max(c2.contract_id) FROM hr_contract c2 WHERE c2.person_id = c.person_id)
) SELECT person_id, contract_id, end_at, company_id, branch_id, registration_number, started_at FROM con
