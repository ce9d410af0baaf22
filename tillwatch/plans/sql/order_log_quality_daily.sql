-- Per UTC arrival day: replays, unusable types, clock skew and late arrival.
WITH raw AS (
  SELECT DATE '1970-01-01' + CAST(epoch_us(arrived_at) // 86400000000 AS INTEGER) AS day, count(*) AS rows
  FROM order_events GROUP BY 1
), ev AS (SELECT DISTINCT ON (seq) * FROM order_events),
d AS (
  SELECT DATE '1970-01-01' + CAST(epoch_us(arrived_at) // 86400000000 AS INTEGER) AS day, count(*) AS events,
         count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('create', 'pay', 'modify', 'cancel', 'refund')) AS ignored_types,
         count(*) FILTER (WHERE event_time * 1000000 > epoch_us(arrived_at)) AS future_stamped,
         count(*) FILTER (WHERE epoch_us(arrived_at) - event_time * 1000000 > 60000000) AS late_60s
  FROM ev GROUP BY 1)
SELECT raw.day, rows, events, rows - events AS replays, ignored_types, future_stamped, late_60s
FROM raw JOIN d ON raw.day = d.day
