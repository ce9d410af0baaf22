-- Delivery slot times moved by an hour, minute and second, wrapped into the day.
SELECT rec_id,
  ((us + 3600000000) % 86400000000 + 86400000000) % 86400000000 AS plus_1_hour,
  ((us + 60000000) % 86400000000 + 86400000000) % 86400000000 AS plus_1_minute,
  ((us + 1000000) % 86400000000 + 86400000000) % 86400000000 AS plus_1_second,
  ((us - 3600000000) % 86400000000 + 86400000000) % 86400000000 AS minus_1_hour,
  ((us - 60000000) % 86400000000 + 86400000000) % 86400000000 AS minus_1_minute,
  ((us - 1000000) % 86400000000 + 86400000000) % 86400000000 AS minus_1_second
FROM (SELECT rec_id, slot_start_us AS us FROM order_times)
