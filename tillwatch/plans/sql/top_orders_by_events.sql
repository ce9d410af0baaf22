-- The twenty orders with the most distinct events.
WITH ev AS (SELECT DISTINCT ON (seq) seq, order_id, event_time FROM order_events),
per AS (SELECT order_id, count(*) AS events, min(event_time) AS first_event, max(event_time) AS last_event
        FROM ev GROUP BY order_id)
SELECT CAST(row_number() OVER (ORDER BY events DESC, order_id) AS INTEGER) AS rank,
       order_id, events, first_event, last_event
FROM per ORDER BY events DESC, order_id LIMIT 20
