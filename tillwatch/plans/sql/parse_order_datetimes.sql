-- Entered date, time and date-time text typed when exactly in the standard layout.
WITH t AS (
  SELECT rec_id,
    CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS order_date,
    CASE WHEN regexp_full_match(time_text, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
          AND CAST(substr(time_text, 1, 2) AS INTEGER) <= 23 AND CAST(substr(time_text, 4, 2) AS INTEGER) <= 59
          AND CAST(substr(time_text, 7, 2) AS INTEGER) <= 59
         THEN (CAST(substr(time_text, 1, 2) AS BIGINT) * 3600 + CAST(substr(time_text, 4, 2) AS BIGINT) * 60
               + CAST(substr(time_text, 7, 2) AS BIGINT)) * 1000000 END AS order_tod_us,
    CASE WHEN regexp_full_match(datetime_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(datetime_text, '%Y-%m-%d %H:%M:%S') END AS order_local
  FROM order_times)
SELECT rec_id, order_date, order_tod_us, order_local, CAST(order_local AS DATE) AS datetime_date FROM t
