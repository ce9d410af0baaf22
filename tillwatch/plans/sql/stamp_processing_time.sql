-- Every record stamped with the load time 2026-03-16 12:34:56.789123 UTC.
SELECT rec_id, DATE '2026-03-16' AS load_date, CAST(45296789123 AS BIGINT) AS load_tod_us,
       TIMESTAMP '2026-03-16 12:34:56.789123' AS load_local,
       TIMESTAMPTZ '2026-03-16 12:34:56.789123+00' AS load_instant, CAST(1773664496789 AS BIGINT) AS load_epoch_ms
FROM order_times
