-- Active, leaver or neither per latest registration.
WITH reg AS (
  SELECT p.* FROM hr_person p
  WHERE p.person_id = (SELECT max(p2.person_id) FROM hr_person p2 WHERE p2.tax_id IS NOT DISTINCT FROM p.tax_id)
), con AS (
  SELECT c.* FROM hr_contract c
  WHERE c.contract_id = (SELECT max(c2.contract_id) FROM hr_contract c2 WHERE c2.person_id = c.person_id)
)
SELECT reg.person_id, reg.tax_id, con.contract_id,
  CASE WHEN co.company_id IS NOT NULL AND con.company_id <> 21 AND reg.blocked <> 'S' AND reg.person_class IS NOT NULL
        AND reg.tax_id <> '' AND left(reg.tax_id, 1) <> ' ' AND reg.full_name <> '' AND left(reg.full_name, 1) <> ' '
        AND (reg.person_class <> 21 OR con.end_at < TIMESTAMP '1900-01-02 00:00:00') THEN 'active'
       WHEN co.company_id IS NOT NULL AND con.company_id <> 21 AND reg.blocked <> 'S' AND reg.person_class = 21
        AND con.end_at > TIMESTAMP '2025-12-01 00:00:00' THEN 'leaver'
       ELSE 'neither' END AS label
FROM reg JOIN con ON con.person_id = reg.person_id LEFT JOIN hr_company co ON co.company_id = con.company_id
