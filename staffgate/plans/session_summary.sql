-- One row per login session.
WITH RECURSIVE parent AS (
  SELECT a.id, (SELECT min(r.id) FROM auth_tokens r WHERE r.type = 'refresh' AND r.token = a.parent_token AND a.parent_token <> '') AS pid FROM auth_tokens a),
walk(id, cur, depth) AS (
  SELECT id, id, 0 FROM parent
  UNION ALL
  SELECT w.id, p.pid, w.depth + 1 FROM walk w JOIN parent p ON p.id = w.cur WHERE p.pid IS NOT NULL AND w.depth < 100000),
roots AS (SELECT w.id, w.cur AS root_id FROM walk w JOIN parent p ON p.id = w.cur WHERE p.pid IS NULL),
g AS (SELECT r.root_id, t.* FROM roots r JOIN auth_tokens t ON t.id = r.id),
newest AS (SELECT root_id, arg_max(struct_pack(revoked := revoked, expires_at := expires_at), struct_pack(r := type = 'refresh', c := created_at, i := id)) AS s
           FROM g GROUP BY root_id)
SELECT g.root_id, rt.user_id, rt.created_at AS started_at, max(g.created_at) AS last_at,
  count(*) FILTER (WHERE g.type = 'refresh') AS refresh_rows, count(*) FILTER (WHERE g.type = 'access') AS access_rows,
  CASE WHEN any_value(n.s).revoked THEN 'revoked' WHEN any_value(n.s).expires_at <= TIMESTAMP '2025-12-08 00:00:00' THEN 'expired' ELSE 'open' END AS state
FROM g JOIN auth_tokens rt ON rt.id = g.root_id LEFT JOIN newest n ON n.root_id = g.root_id
GROUP BY g.root_id, rt.user_id, rt.created_at
