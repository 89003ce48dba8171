-- Active accounts whose hash was never set.
SELECT id, username, ms_oid IS NOT NULL AS has_sso, created_at FROM dir_users WHERE is_active AND hashed_password = 'NOT_SET'
