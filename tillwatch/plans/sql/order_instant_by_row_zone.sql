-- Order wall clock read in the zone text the device reported; region names must be exact,
-- offsets are '+HH:MM' / '-HH:MM' or UTC/GMT followed by a signed hour with optional minutes.
WITH z AS (
  SELECT rec_id, local_ts, zone,
    CASE WHEN zone IN ('UTC', 'GMT', 'Z') THEN '+00:00'
         WHEN regexp_full_match(zone, '[+-][0-9]{2}:[0-9]{2}') THEN zone
         WHEN regexp_full_match(zone, '(UTC|GMT)[+-][0-9]{1,2}(:[0-9]{2})?') THEN
           substr(zone, 4, 1) || lpad(regexp_extract(zone, '[+-]([0-9]{1,2})', 1), 2, '0') || ':' ||
           coalesce(nullif(regexp_extract(zone, ':([0-9]{2})$', 1), ''), '00')
    END AS off,
    zone IN (SELECT name FROM pg_timezone_names()) AS is_region
  FROM order_times
), v AS (
  SELECT rec_id, local_ts, zone, off, is_region,
    CASE WHEN off IS NOT NULL THEN CAST(substr(off, 2, 2) AS INTEGER) * 60 + CAST(substr(off, 5, 2) AS INTEGER) END AS mins
  FROM z
), ok AS (
  SELECT *, coalesce((off IS NOT NULL AND mins <= 1080 AND CAST(substr(off, 5, 2) AS INTEGER) < 60)
                     OR (off IS NULL AND is_region), false) AS zone_valid
  FROM v
), inst AS (
  SELECT rec_id, zone_valid,
    CASE WHEN NOT zone_valid OR local_ts IS NULL THEN NULL
         WHEN off IS NOT NULL THEN CAST(local_ts - (CASE WHEN off LIKE '-%' THEN -1 ELSE 1 END) * to_minutes(mins) AS TIMESTAMPTZ)
         ELSE timezone(zone, local_ts) END AS order_instant
  FROM ok)
SELECT rec_id, zone_valid, order_instant, epoch_ms(date_trunc('millisecond', order_instant)) AS epoch_ms FROM inst
