-- E-mail addresses shared by active accounts.
SELECT min(email) AS email, list_sort(list(id)) AS ids, min(id) AS lowest_id
FROM dir_users WHERE is_active AND email IS NOT NULL GROUP BY lower(strip_accents(rtrim(email))) HAVING count(*) >= 2
