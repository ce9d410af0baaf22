-- Per arrival hour: how far arrival trails the event-time stamp.
WITH ev AS (SELECT DISTINCT ON (seq) seq, event_time, arrived_at FROM order_events),
l AS (SELECT epoch_us(arrived_at) AS us, epoch_us(arrived_at) - event_time * 1000000 AS lag_us FROM ev)
SELECT to_timestamp((us // 3600000000) * 3600) AS hour, count(*) AS events,
       count(*) FILTER (WHERE lag_us > 1000000) AS behind_1s,
       count(*) FILTER (WHERE lag_us > 60000000) AS behind_60s,
       count(*) FILTER (WHERE lag_us < 0) AS ahead,
       max(lag_us) AS max_lag_us, sum(lag_us)::DOUBLE / (count(*) * 1000000.0::DOUBLE) AS mean_lag_s
FROM l GROUP BY 1
