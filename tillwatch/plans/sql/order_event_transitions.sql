-- Consecutive event types within an order: volume, orders, steps back in event time and mean gap.
WITH ev AS (
  SELECT DISTINCT ON (seq) seq, order_id, event_type, event_time FROM order_events
), steps AS (
  SELECT order_id, event_type AS to_type, event_time::HUGEINT AS t,
         lag(event_type) OVER w AS from_type, CAST(lag(event_time) OVER w AS HUGEINT) AS before, row_number() OVER w AS k
  FROM ev WINDOW w AS (PARTITION BY order_id ORDER BY seq)
)
SELECT from_type, to_type, count(*) AS transitions, count(DISTINCT order_id) AS orders,
       count(*) FILTER (WHERE t < before) AS backwards, sum(t - before)::DOUBLE / count(*) AS mean_gap_s
FROM steps WHERE k > 1 GROUP BY from_type, to_type
