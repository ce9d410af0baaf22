-- Orders whose first pay followed their first create, and how many paid within each candidate deadline.
WITH ev AS (
  SELECT DISTINCT ON (seq) seq, order_id, event_type, event_time FROM order_events WHERE event_type IN ('create', 'pay')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, event_type ORDER BY seq) AS rn FROM ev
), paid AS (
  SELECT p.event_time - c.event_time AS lat
  FROM ranked c JOIN ranked p ON c.order_id = p.order_id
  WHERE c.event_type = 'create' AND c.rn = 1 AND p.event_type = 'pay' AND p.rn = 1 AND c.seq < p.seq
), d AS (SELECT CAST(unnest([300, 600, 900, 1200, 1800, 3600]) AS INTEGER) AS deadline_s)
SELECT deadline_s, (SELECT count(*) FROM paid) AS paid_orders,
       count(*) FILTER (WHERE lat < deadline_s) AS on_time,
       (SELECT count(*) FROM paid) - count(*) FILTER (WHERE lat < deadline_s) AS late,
       count(*) FILTER (WHERE lat < deadline_s) / (SELECT count(*) FROM paid) AS on_time_share
FROM d, paid GROUP BY deadline_s
