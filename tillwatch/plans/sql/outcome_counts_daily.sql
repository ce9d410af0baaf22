-- Per UTC day of each order's first create-or-pay row: outcomes of the basic monitor and their orders.
WITH RECURSIVE lc AS (
  SELECT DISTINCT ON (seq) * FROM order_events WHERE event_type IN ('create', 'pay')
), days AS (
  SELECT order_id, DATE '1970-01-01' + CAST(floor(arg_min(event_time, seq) / 86400) AS INTEGER) AS day
  FROM lc GROUP BY order_id
), r AS (
  SELECT order_id, event_type = 'pay' AS is_pay, event_time * 1000 AS tm,
         row_number() OVER (PARTITION BY order_id ORDER BY seq) AS i FROM lc
), fold(order_id, i, paid, timer, pending, emitted) AS (
  SELECT DISTINCT order_id, CAST(0 AS BIGINT), false, CAST(0 AS BIGINT), CAST([] AS BIGINT[]), CAST(NULL AS VARCHAR) FROM r
  UNION ALL
  SELECT f.order_id, f.i + 1,
    CASE WHEN r.is_pay THEN f.timer <= 0 ELSE false END,
    CASE WHEN r.is_pay THEN (CASE WHEN f.timer > 0 THEN 0 ELSE r.tm END)
         ELSE (CASE WHEN f.paid THEN 0 ELSE r.tm + 900000 END) END,
    CASE WHEN r.is_pay THEN (CASE WHEN f.timer > 0 THEN list_filter(f.pending, lambda x: x <> f.timer)
                                  ELSE list_distinct(list_append(f.pending, r.tm)) END)
         ELSE (CASE WHEN f.paid THEN list_filter(f.pending, lambda x: x <> f.timer)
                    ELSE list_distinct(list_append(f.pending, r.tm + 900000)) END) END,
    CASE WHEN r.is_pay AND f.timer > 0 THEN (CASE WHEN f.timer > r.tm THEN 'paid' ELSE 'paid_late' END)
         WHEN NOT r.is_pay AND f.paid THEN 'paid' END
  FROM fold f JOIN r ON r.order_id = f.order_id AND r.i = f.i + 1
), final AS (
  SELECT order_id, arg_max(paid, i) AS paid, arg_max(len(pending), i) AS n FROM fold GROUP BY order_id
), outcomes AS (
  SELECT order_id, emitted AS status FROM fold WHERE emitted IS NOT NULL
  UNION ALL
  SELECT order_id, CASE WHEN k = 1 AND paid THEN 'pay_without_create' ELSE 'unpaid' END
  FROM final, range(1, n + 1) AS t(k)
)
SELECT day, status, count(*) AS outcomes, count(DISTINCT o.order_id) AS orders
FROM outcomes o JOIN days d ON o.order_id = d.order_id GROUP BY day, status
