-- Lines, requests, repeats, late requests and greatest lag per kind.
SELECT kind, count(*) AS lines, count(DISTINCT seq) AS requests, count(*) - count(DISTINCT seq) AS repeated,
  count(DISTINCT seq) FILTER (WHERE logged_at - "at" > INTERVAL 10 MINUTE) AS late,
  floor(max(epoch_us(logged_at) - epoch_us("at")) / 1000000) AS max_lag_seconds
FROM api_requests GROUP BY kind
