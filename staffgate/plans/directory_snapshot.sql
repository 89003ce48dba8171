-- All accounts in comparison shape.
SELECT id, username, full_name, is_active, unit, job, branche AS department FROM dir_users
