-- Calendar fields of the promised delivery date.
SELECT rec_id, CAST(year(d) AS INTEGER) AS year, upper(monthname(d)) AS month_name, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day_of_month, upper(dayname(d)) AS day_of_week,
       CAST(dayofyear(d) AS INTEGER) AS day_of_year,
       CAST(dayofyear(make_date(year(d), 12, 31)) AS INTEGER) AS year_length,
       CAST(day(last_day(d)) AS INTEGER) AS month_length,
       dayofyear(make_date(year(d), 12, 31)) = 366 AS is_leap
FROM (SELECT rec_id, promised_on AS d FROM order_times)
