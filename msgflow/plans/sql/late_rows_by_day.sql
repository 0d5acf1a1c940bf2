WITH d AS (SELECT DISTINCT "partition", "offset", ts FROM callbacks WHERE type = 'delivered'),
s AS (SELECT *, (epoch_ms(ts) // 86400000) * 86400000 + 86400000 AS window_end,
             max(ts) OVER (PARTITION BY "partition" ORDER BY "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time
      FROM d)
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS delivered,
       count(*) FILTER (WHERE window_end + 100 <= epoch_ms(stream_time)) AS dropped,
       count(*) FILTER (WHERE window_end + 100 <= epoch_ms(stream_time)) / count(*) AS dropped_share
FROM s GROUP BY 1
