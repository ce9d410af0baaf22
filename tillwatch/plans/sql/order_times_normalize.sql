-- One trusted wall clock per record (standard date-time text, else the entered fields, else the
-- device clock) and its instant in the store's zone.
WITH t AS (
  SELECT o.*,
    CASE WHEN regexp_full_match(datetime_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(datetime_text, '%Y-%m-%d %H:%M:%S') END AS from_text,
    CASE WHEN hh BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59 AND ss BETWEEN 0 AND 59
         THEN CAST(try(make_date(y, mo, dd)) AS TIMESTAMP)
              + to_microseconds((CAST(hh AS BIGINT) * 3600 + mi * 60 + ss) * 1000000) END AS from_fields
  FROM order_times o
), l AS (
  SELECT *, coalesce(from_text, from_fields, local_ts) AS order_local,
    CASE WHEN from_text IS NOT NULL THEN 'text' WHEN from_fields IS NOT NULL THEN 'fields'
         WHEN local_ts IS NOT NULL THEN 'wall_clock' END AS time_source
  FROM t)
SELECT l.rec_id, l.order_id, l.store_id, l.order_local, l.time_source,
  CASE WHEN s.zone IS NULL OR l.order_local IS NULL THEN NULL
       WHEN regexp_full_match(s.zone, '[+-][0-9]{2}:[0-9]{2}')
         THEN CAST(l.order_local - (CASE WHEN s.zone LIKE '-%' THEN -1 ELSE 1 END)
                   * to_minutes(CAST(substr(s.zone, 2, 2) AS BIGINT) * 60 + CAST(substr(s.zone, 5, 2) AS BIGINT))
                   AS TIMESTAMPTZ)
       ELSE timezone(s.zone, l.order_local) END AS order_instant,
  l.promised_on, l.paid_at, CAST(make_timestamp(l.paid_epoch_ms * 1000) AS TIMESTAMPTZ) AS settled_at
FROM l LEFT JOIN stores s ON l.store_id = s.store_id
