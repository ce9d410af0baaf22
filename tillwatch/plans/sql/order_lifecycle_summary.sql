-- One line per order: event counts, first and last event time and matching group.
WITH ev AS (
  SELECT DISTINCT ON (seq) seq, order_id, event_type, tx_id, event_time FROM order_events
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, event_type ORDER BY seq) AS rn
  FROM ev WHERE event_type IN ('create', 'pay')
), c AS (SELECT order_id, seq AS c_seq, event_time AS c_time FROM ranked WHERE event_type = 'create' AND rn = 1),
p AS (SELECT order_id, seq AS p_seq, event_time AS p_time FROM ranked WHERE event_type = 'pay' AND rn = 1),
grp AS (
  SELECT coalesce(c.order_id, p.order_id) AS order_id, c_time, p_time,
    CASE WHEN c_seq IS NOT NULL AND p_seq IS NOT NULL AND c_seq < p_seq AND p_time < c_time + 900 THEN 'paid_on_time'
         WHEN c_seq IS NOT NULL AND p_seq IS NOT NULL AND c_seq < p_seq THEN 'paid_late'
         WHEN c_seq IS NOT NULL AND p_seq IS NOT NULL THEN 'pay_before_order'
         WHEN c_seq IS NOT NULL THEN 'unpaid' ELSE 'pay_without_order' END AS grp
  FROM c FULL OUTER JOIN p ON c.order_id = p.order_id),
per AS (SELECT order_id, count(*) AS events,
               count(*) FILTER (WHERE event_type = 'create') AS creates,
               count(*) FILTER (WHERE event_type = 'pay') AS pays,
               min(event_time) AS first_event, max(event_time) AS last_event
        FROM ev GROUP BY order_id)
SELECT per.order_id, events, creates, pays, events - creates - pays AS others, first_event, last_event, grp.grp
FROM per LEFT JOIN grp ON per.order_id = grp.order_id
