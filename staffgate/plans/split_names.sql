-- First and last name split at the first space.
SELECT person_id, full_name,
  CASE WHEN strpos(full_name, ' ') > 0 THEN substr(full_name, 1, strpos(full_name, ' ') - 1) ELSE full_name END AS first_name,
  CASE WHEN strpos(full_name, ' ') > 0 THEN substr(full_name, strpos(full_name, ' ') + 1) WHEN full_name IS NOT NULL THEN '' END AS last_name
FROM hr_person
