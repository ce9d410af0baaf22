-- Smallest whole-second disorder delay keeping late rows at or under 0.1% of distinct events.
WITH ev AS (SELECT DISTINCT ON (seq) seq, batch_no, event_time FROM order_events),
b AS (SELECT batch_no, max(event_time) AS bm FROM ev GROUP BY batch_no),
m AS (SELECT batch_no, max(bm) OVER (ORDER BY batch_no ROWS UNBOUNDED PRECEDING) AS m FROM b),
pm AS (SELECT batch_no, lag(m) OVER (ORDER BY batch_no) AS prev_m FROM m),
lat AS (SELECT CASE WHEN prev_m IS NULL THEN -1 ELSE least(greatest(prev_m - event_time - 1, -1), 86400) END AS l
        FROM ev JOIN pm ON ev.batch_no = pm.batch_no),
total AS (SELECT count(*) AS n FROM lat),
hist AS (SELECT l, count(*) AS c FROM lat GROUP BY l),
ge AS (SELECT l, c, sum(c) OVER (ORDER BY l DESC ROWS UNBOUNDED PRECEDING) AS ge FROM hist),
cand AS (
  SELECT 0 AS d, (SELECT coalesce(sum(c), 0) FROM hist WHERE l >= 0) AS late
  UNION ALL SELECT l + 1, ge - c FROM ge WHERE l + 1 BETWEEN 1 AND 86400),
fallback AS (SELECT (SELECT coalesce(sum(c), 0) FROM hist WHERE l >= 86400) AS late)
SELECT CAST(coalesce(min(d), 86400) AS INTEGER) AS delay_s,
       CAST(coalesce(arg_min(late, d), (SELECT late FROM fallback)) AS BIGINT) AS late_rows,
       (SELECT n FROM total) AS events
FROM cand, total WHERE late <= 0.001 * n
