-- General-scope departments in directory shape.
SELECT CAST(department_code AS VARCHAR) AS erp_id, name FROM hr_department WHERE scope = 'G'
