-- Delay-aware monitor over the finished log, folded row by row per order with a recursive CTE.
WITH RECURSIVE r AS (
  SELECT order_id, event_type = 'pay' AS is_pay, event_time * 1000 AS tm,
         row_number() OVER (PARTITION BY order_id ORDER BY seq) AS i
  FROM (SELECT DISTINCT ON (seq) * FROM order_events WHERE event_type IN ('create', 'pay'))
), fold(order_id, i, paid, timer, pending, emitted) AS (
  SELECT DISTINCT order_id, CAST(0 AS BIGINT), false, CAST(0 AS BIGINT), CAST([] AS BIGINT[]), CAST(NULL AS VARCHAR) FROM r
  UNION ALL
  SELECT f.order_id, f.i + 1,
    CASE WHEN r.is_pay THEN f.timer <= 0
         ELSE (CASE WHEN f.paid AND f.timer <= 0 THEN true ELSE false END) END,
    CASE WHEN r.is_pay THEN (CASE WHEN f.timer > 0 THEN 0 ELSE r.tm END)
         ELSE (CASE WHEN f.paid AND f.timer > 0 THEN 0 WHEN f.paid THEN f.timer ELSE r.tm + 900000 END) END,
    CASE WHEN r.is_pay THEN (CASE WHEN f.timer > 0 THEN list_filter(f.pending, lambda x: x <> f.timer)
                                  ELSE list_distinct(list_append(f.pending, r.tm)) END)
         ELSE (CASE WHEN f.paid AND f.timer > 0 THEN list_filter(f.pending, lambda x: x <> f.timer)
                    WHEN f.paid THEN f.pending
                    ELSE list_distinct(list_append(f.pending, r.tm + 900000)) END) END,
    CASE WHEN r.is_pay AND f.timer > 0 THEN (CASE WHEN f.timer > r.tm THEN 'paid' ELSE 'paid_late' END)
         WHEN NOT r.is_pay AND f.paid AND f.timer > 0 THEN
              (CASE WHEN f.timer >= r.tm THEN 'paid' ELSE 'paid_create_delayed' END) END
  FROM fold f JOIN r ON r.order_id = f.order_id AND r.i = f.i + 1
), final AS (
  SELECT order_id, arg_max(paid, i) AS paid, arg_max(len(pending), i) AS n FROM fold GROUP BY order_id
), fired AS (
  SELECT order_id, CASE WHEN paid THEN 'pay_without_create' ELSE 'unpaid' END AS status
  FROM final, range(1, n + 1) AS t(k)
), outcomes AS (
  SELECT order_id, emitted AS status FROM fold WHERE emitted IS NOT NULL
  UNION ALL SELECT order_id, status FROM fired
)
SELECT order_id, status,
  CASE status WHEN 'paid' THEN ' 支付成功 。。。' WHEN 'paid_create_delayed' THEN ' 支付成功 ,但是订单事件延迟 。。。'
              WHEN 'paid_late' THEN ' 支付超时 。。。 ' WHEN 'pay_without_create' THEN '支付成功，下单事件未到达 。。。'
              ELSE '订单取消 。。。' END AS result_msg,
  CASE WHEN status IN ('paid', 'paid_create_delayed') THEN 'main' ELSE 'side' END AS channel
FROM outcomes
