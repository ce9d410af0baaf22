-- Orders holding more payments than refunds and the one payment the shop may keep.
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
money AS (
  SELECT order_id,
         count(DISTINCT tx_id) FILTER (WHERE event_type = 'pay' AND tx_id <> '')
           + count(*) FILTER (WHERE event_type = 'pay' AND coalesce(tx_id, '') = '') AS payments,
         count(*) FILTER (WHERE event_type = 'refund') AS refunds
  FROM ev GROUP BY order_id),
due AS (
  SELECT m.order_id, g.grp, payments, refunds,
         payments - refunds - CASE WHEN g.grp IN ('paid_on_time', 'pay_before_order') THEN 1 ELSE 0 END AS due
  FROM money m LEFT JOIN grp g ON m.order_id = g.order_id)
SELECT * FROM due WHERE due > 0
