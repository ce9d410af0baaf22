-- Hour, minute and second of the delivery slot's time of day, fractions dropped.
SELECT rec_id, CAST(slot_start_us // 3600000000 AS INTEGER) AS slot_hour,
       CAST((slot_start_us // 60000000) % 60 AS INTEGER) AS slot_minute,
       CAST((slot_start_us // 1000000) % 60 AS INTEGER) AS slot_second
FROM order_times
