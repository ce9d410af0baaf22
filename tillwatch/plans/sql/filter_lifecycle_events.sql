-- Exact create and pay events, one row per seq.
SELECT DISTINCT ON (seq) seq, order_id, event_type, tx_id, event_time
FROM order_events WHERE event_type IN ('create', 'pay')
