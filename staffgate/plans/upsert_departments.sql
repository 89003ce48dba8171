-- Next department catalog after merging source departments by ERP code.
WITH src AS (
  SELECT CAST(department_code AS VARCHAR) AS erp_id, max(name) AS name FROM hr_department WHERE scope = 'G' GROUP BY 1),
mx AS (SELECT coalesce(max(id), 0) AS m FROM dir_departments)
SELECT d.id, d.erp_id, coalesce(s.name, d.name) AS name, d.created_at,
  CASE WHEN s.erp_id IS NOT NULL AND s.name IS DISTINCT FROM d.name THEN TIMESTAMP '2025-12-08 00:00:00' ELSE d.updated_at END AS updated_at
FROM dir_departments d LEFT JOIN src s ON s.erp_id = d.erp_id
UNION ALL
SELECT (SELECT m FROM mx) + row_number() OVER (ORDER BY s.erp_id), s.erp_id, s.name, TIMESTAMP '2025-12-08 00:00:00', TIMESTAMP '2025-12-08 00:00:00'
FROM src s WHERE NOT EXISTS (SELECT 1 FROM dir_departments d WHERE d.erp_id = s.erp_id)
