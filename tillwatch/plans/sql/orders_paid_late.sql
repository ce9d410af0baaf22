-- Orders whose first pay (by seq) follows their first create at or after create + 900 s.
WITH ev AS (
  SELECT DISTINCT ON (seq) seq, order_id, event_type, tx_id, event_time, arrived_at FROM order_events
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, event_type ORDER BY seq) AS rn,
         count(*) OVER (PARTITION BY order_id, event_type) AS n
  FROM ev WHERE event_type IN ('create', 'pay')
), c AS (
  SELECT order_id, seq AS c_seq, event_time AS c_time, n AS creates FROM ranked WHERE event_type = 'create' AND rn = 1
), p AS (
  SELECT order_id, seq AS p_seq, event_time AS p_time, tx_id AS p_tx, n AS pays FROM ranked WHERE event_type = 'pay' AND rn = 1
)
SELECT c.order_id, c_time AS create_time, p_time AS pay_time, p_time - c_time AS latency_s, p_tx AS tx_id
FROM c JOIN p ON c.order_id = p.order_id
WHERE c_seq < p_seq AND p_time >= c_time + 900
