-- Export renderings of the order wall clock.
SELECT rec_id, strftime(t, '%Y%m%d') AS basic_date, strftime(t, '%Y-%m-%d') AS iso_date,
       rtrim(rtrim(strftime(t, '%H:%M:%S.%f'), '0'), '.') AS iso_time,
       strftime(t, '%I:%M:%S') AS time_12h, strftime(t, '%Y-%m-%d %I:%M:%S') AS datetime_12h,
       strftime(t, '%Y-%m-%d %H:%M:%S') AS datetime_24h, strftime(t, '%Y年%m月%d日') AS chinese_date
FROM (SELECT rec_id, local_ts AS t FROM order_times)
