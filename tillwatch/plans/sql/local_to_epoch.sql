-- Wall-clock order times read in Asia/Shanghai (and at +08:00) as epoch seconds and milliseconds.
SELECT rec_id, CAST(floor(epoch(timezone('Asia/Shanghai', local_ts))) AS BIGINT) AS epoch_s,
       epoch_ms(timezone('Asia/Shanghai', date_trunc('millisecond', local_ts))) AS epoch_ms,
       epoch_ms(date_trunc('millisecond', local_ts)) - 28800000 AS epoch_ms_plus8
FROM order_times
