-- Repeated unique values and tokens of unknown users.
SELECT 'dir_users.username' AS rule, min(username) AS value, list_sort(list(id)) AS ids FROM dir_users WHERE username IS NOT NULL GROUP BY lower(strip_accents(rtrim(username))) HAVING count(*) >= 2
UNION ALL
SELECT 'dir_users.ms_oid' AS rule, min(ms_oid) AS value, list_sort(list(id)) AS ids FROM dir_users WHERE ms_oid IS NOT NULL GROUP BY lower(strip_accents(rtrim(ms_oid))) HAVING count(*) >= 2
UNION ALL
SELECT 'dir_departments.erp_id' AS rule, min(erp_id) AS value, list_sort(list(id)) AS ids FROM dir_departments WHERE erp_id IS NOT NULL GROUP BY lower(strip_accents(rtrim(erp_id))) HAVING count(*) >= 2
UNION ALL
SELECT 'dir_departments.name' AS rule, min(name) AS value, list_sort(list(id)) AS ids FROM dir_departments WHERE name IS NOT NULL GROUP BY lower(strip_accents(rtrim(name))) HAVING count(*) >= 2
UNION ALL
SELECT 'dir_positions.erp_id' AS rule, min(erp_id) AS value, list_sort(list(id)) AS ids FROM dir_positions WHERE erp_id IS NOT NULL GROUP BY lower(strip_accents(rtrim(erp_id))) HAVING count(*) >= 2
UNION ALL
SELECT 'dir_positions.name' AS rule, min(name) AS value, list_sort(list(id)) AS ids FROM dir_positions WHERE name IS NOT NULL GROUP BY lower(strip_accents(rtrim(name))) HAVING count(*) >= 2
UNION ALL
SELECT 'auth_tokens.user_id', CAST(user_id AS VARCHAR), list_sort(list(id)) FROM auth_tokens t WHERE NOT EXISTS (SELECT 1 FROM dir_users u WHERE u.id = t.user_id) GROUP BY user_id
