-- Payment instants as epoch values, truncated to the second and as Asia/Shanghai wall clock; settlement ms as instants.
SELECT rec_id, CAST(floor(epoch(paid_at)) AS BIGINT) AS paid_epoch_s, epoch_ms(date_trunc('millisecond', paid_at)) AS paid_epoch_ms,
       date_trunc('second', paid_at) AS paid_at_second, timezone('Asia/Shanghai', paid_at) AS paid_local,
       CAST(make_timestamp(paid_epoch_ms * 1000) AS TIMESTAMPTZ) AS settled_at
FROM order_times
