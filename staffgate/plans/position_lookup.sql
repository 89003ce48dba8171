-- All directory positions.
SELECT id, erp_id, name, department_id, branch FROM dir_positions
