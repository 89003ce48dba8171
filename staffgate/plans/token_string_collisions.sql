-- Token strings on more than one ledger row.
SELECT token, list_sort(list(id)) AS ids, count(DISTINCT user_id) AS user_count,
  min(coalesce(revoked, false)) <> max(coalesce(revoked, false)) AS revoked_mixed
FROM auth_tokens GROUP BY token HAVING count(*) >= 2
