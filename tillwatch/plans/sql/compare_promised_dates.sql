-- Promised date against the order's wall-clock date.
SELECT rec_id, promised_on > CAST(local_ts AS DATE) AS is_after, promised_on < CAST(local_ts AS DATE) AS is_before,
       promised_on = CAST(local_ts AS DATE) AS is_equal
FROM order_times
