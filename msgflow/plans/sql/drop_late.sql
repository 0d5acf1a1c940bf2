WITH d AS (SELECT DISTINCT "partition", "offset", ts, "from", "to" FROM callbacks WHERE type = 'delivered'),
s AS (SELECT *, (epoch_ms(ts) // 86400000) * 86400000 + 86400000 AS window_end,
             max(ts) OVER (PARTITION BY "partition" ORDER BY "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time
      FROM d)
SELECT "partition", "offset", "from", "to", ts, window_end, stream_time
FROM s WHERE window_end + 100 <= epoch_ms(stream_time)
