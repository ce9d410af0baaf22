-- Each event's expiry: create + 900 s, or the pay's own time, in ms.
SELECT DISTINCT ON (seq) seq, order_id, event_type, event_time,
  CASE WHEN event_type = 'create' THEN (event_time + 900) * 1000
       WHEN event_type = 'pay' THEN event_time * 1000 END AS deadline_ms
FROM order_events
