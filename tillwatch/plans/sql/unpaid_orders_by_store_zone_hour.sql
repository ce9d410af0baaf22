-- Unpaid orders by the time zone of their store and the local hour of their first create.
WITH ev AS (
  SELECT DISTINCT ON (seq) seq, order_id, event_type, event_time FROM order_events WHERE event_type IN ('create', 'pay')
), unpaid AS (
  SELECT order_id, arg_min(event_time, seq) AS create_time FROM ev
  GROUP BY order_id HAVING count(*) FILTER (WHERE event_type = 'pay') = 0
), os AS (SELECT order_id, store_id FROM (
  SELECT order_id, store_id, row_number() OVER (PARTITION BY order_id ORDER BY rec_id) AS k FROM order_times) WHERE k = 1)
SELECT s.zone,
  CAST(extract(hour FROM CASE
    WHEN regexp_full_match(s.zone, '[+-][0-9]{2}:[0-9]{2}')
      THEN make_timestamp(create_time * 1000000) + (CASE WHEN s.zone LIKE '-%' THEN -1 ELSE 1 END)
           * to_minutes(CAST(substr(s.zone, 2, 2) AS BIGINT) * 60 + CAST(substr(s.zone, 5, 2) AS BIGINT))
    ELSE timezone(s.zone, to_timestamp(create_time)) END) AS INT) AS hour,
  count(*) AS unpaid
FROM unpaid u LEFT JOIN os ON u.order_id = os.order_id LEFT JOIN stores s ON s.store_id = os.store_id
GROUP BY ALL
