-- Orders known by 2026-03-07 00:00 UTC to be created, unpaid and past their deadline.
WITH ev AS (
  SELECT DISTINCT ON (seq) seq, order_id, event_type, event_time FROM order_events
  WHERE arrived_at <= to_timestamp(1772841600) AND event_type IN ('create', 'pay')
), c AS (
  SELECT order_id, arg_min(event_time, seq) AS create_time FROM ev WHERE event_type = 'create' GROUP BY order_id
), p AS (SELECT DISTINCT order_id FROM ev WHERE event_type = 'pay')
SELECT c.order_id, create_time, create_time + 900 AS deadline, 1772841600 - (create_time + 900) AS overdue_s
FROM c ANTI JOIN p ON c.order_id = p.order_id
WHERE create_time + 900 <= 1772841600
