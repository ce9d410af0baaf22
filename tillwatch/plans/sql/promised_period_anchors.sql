-- Month and week anchors of the promised delivery date.
SELECT rec_id, CAST(date_trunc('month', d) AS DATE) AS first_of_month, last_day(d) + 1 AS first_of_next_month,
       make_date(year(d) + 1, 1, 1) AS first_of_next_year, make_date(year(d), month(d), 2) AS second_of_month,
       last_day(d) AS last_of_month, d - CAST(isodow(d) AS INTEGER) AS previous_sunday,
       d + CAST(8 - isodow(d) AS INTEGER) AS next_monday
FROM (SELECT rec_id, promised_on AS d FROM order_times)
