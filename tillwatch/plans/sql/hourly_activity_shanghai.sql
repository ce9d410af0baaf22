-- Activity by hour of day of the event time as wall clock in Asia/Shanghai.
WITH ev AS (SELECT DISTINCT ON (seq) seq, order_id, event_type, event_time FROM order_events)
SELECT CAST(hour(timezone('Asia/Shanghai', to_timestamp(event_time))) AS INTEGER) AS hour,
       count(*) AS events,
       count(*) FILTER (WHERE event_type = 'create') AS creates,
       count(*) FILTER (WHERE event_type = 'pay') AS pays,
       count(DISTINCT order_id) AS orders
FROM ev GROUP BY 1
