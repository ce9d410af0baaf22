-- Order date, time of day (microseconds) and wall clock from the separately entered fields.
WITH t AS (
  SELECT rec_id, try(make_date(y, mo, dd)) AS order_date,
         CASE WHEN hh BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59 AND ss BETWEEN 0 AND 59
              THEN (CAST(hh AS BIGINT) * 3600 + mi * 60 + ss) * 1000000 END AS order_tod_us
  FROM order_times)
SELECT rec_id, order_date, order_tod_us, CAST(order_date AS TIMESTAMP) + to_microseconds(order_tod_us) AS order_local
FROM t
