-- Promised dates one year, month and day back and forward, clamped to the month's end.
SELECT rec_id,
  CAST(d - INTERVAL 1 YEAR AS DATE) AS minus_1_year, CAST(d - INTERVAL 1 MONTH AS DATE) AS minus_1_month,
  CAST(d - INTERVAL 1 DAY AS DATE) AS minus_1_day, CAST(d + INTERVAL 1 YEAR AS DATE) AS plus_1_year,
  CAST(d + INTERVAL 1 MONTH AS DATE) AS plus_1_month, CAST(d + INTERVAL 1 DAY AS DATE) AS plus_1_day
FROM (SELECT rec_id, promised_on AS d FROM order_times)
