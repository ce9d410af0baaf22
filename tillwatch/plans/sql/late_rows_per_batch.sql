-- Per ingest batch: rows, rows at or behind the previous batch's watermark, and the watermark after it.
WITH ev AS (SELECT DISTINCT ON (seq) seq, batch_no, event_time FROM order_events),
b AS (SELECT batch_no, count(*) AS rows, max(event_time) AS bm FROM ev GROUP BY batch_no),
m AS (SELECT batch_no, rows, max(bm) OVER (ORDER BY batch_no ROWS UNBOUNDED PRECEDING) AS m FROM b),
pm AS (SELECT *, lag(m) OVER (ORDER BY batch_no) AS prev_m FROM m),
late AS (
  SELECT ev.batch_no, count(*) AS late_rows, max(prev_m - event_time) AS max_behind_s
  FROM ev JOIN pm ON ev.batch_no = pm.batch_no
  WHERE prev_m IS NOT NULL AND event_time * 1000 <= prev_m * 1000 - 1001
  GROUP BY ev.batch_no)
SELECT pm.batch_no, rows, coalesce(late_rows, 0) AS late_rows, m * 1000 - 1001 AS watermark_ms, max_behind_s
FROM pm LEFT JOIN late ON pm.batch_no = late.batch_no
