-- Order wall clock read in the zone of the store that took the order.
SELECT o.rec_id, o.store_id, s.zone AS store_zone,
  CASE WHEN s.zone IS NULL THEN NULL
       WHEN regexp_full_match(s.zone, '[+-][0-9]{2}:[0-9]{2}')
         THEN CAST(o.local_ts - (CASE WHEN s.zone LIKE '-%' THEN -1 ELSE 1 END)
                   * to_minutes(CAST(substr(s.zone, 2, 2) AS BIGINT) * 60 + CAST(substr(s.zone, 5, 2) AS BIGINT))
                   AS TIMESTAMPTZ)
       ELSE timezone(s.zone, o.local_ts) END AS order_instant
FROM order_times o LEFT JOIN stores s ON o.store_id = s.store_id
