-- Reporting-period labels of each request day.
WITH d AS (SELECT DISTINCT CAST("at" AS DATE) AS day FROM api_requests),
x AS (SELECT day, day - (isodow(day) - 1) * INTERVAL 1 DAY - INTERVAL 7 DAY AS lw, day - day(day) * INTERVAL 1 DAY AS lm FROM d)
SELECT day, strftime(day, '%B %d, %Y') AS date_str, strftime(day, '%Y-%m-%d') AS date_iso,
  strftime(lw, '%Y-%m-%d') AS last_week_start, strftime(lw + INTERVAL 6 DAY, '%Y-%m-%d') AS last_week_end,
  strftime(day, '%B %Y') AS month_label, year(day) AS year, strftime(lm, '%B %Y') AS last_month, strftime(lm, '%Y-%m') AS last_month_iso
FROM x
