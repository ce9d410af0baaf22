-- Each event with its epoch-second stamp as an instant.
SELECT DISTINCT ON (seq) seq, order_id, event_type, event_time, to_timestamp(event_time) AS event_ts
FROM order_events
