-- Newest person row per raw tax id.
WITH reg AS (
  SELECT p.* FROM hr_person p
  WHERE p.person_id = (SELECT max(p2.person_id) FROM hr_person p2 WHERE p2.tax_id IS NOT DISTINCT FROM p.tax_id)
) SELECT person_id, tax_id, full_name, blocked, person_class, state_id FROM reg
