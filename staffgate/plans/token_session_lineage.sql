-- Root and depth of every ledger row along parent links.
WITH RECURSIVE parent AS (
  SELECT a.id, (SELECT min(r.id) FROM auth_tokens r WHERE r.type = 'refresh' AND r.token = a.parent_token AND a.parent_token <> '') AS pid FROM auth_tokens a),
walk(id, cur, depth) AS (
  SELECT id, id, 0 FROM parent
  UNION ALL
  SELECT w.id, p.pid, w.depth + 1 FROM walk w JOIN parent p ON p.id = w.cur WHERE p.pid IS NOT NULL AND w.depth < 100000),
ends AS (SELECT w.id, w.cur, w.depth FROM walk w JOIN parent p ON p.id = w.cur WHERE p.pid IS NULL)
SELECT p.id, e.cur AS root_id, CAST(e.depth AS INTEGER) AS depth FROM parent p LEFT JOIN ends e ON e.id = p.id
