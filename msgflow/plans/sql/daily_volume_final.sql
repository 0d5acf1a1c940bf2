WITH d AS (SELECT DISTINCT "partition", "offset", ts, "from", "to" FROM callbacks WHERE type = 'delivered'),
s AS (SELECT *, (epoch_ms(ts) // 86400000) * 86400000 AS start,
             max(ts) OVER (PARTITION BY "partition" ORDER BY "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time
      FROM d),
m AS (SELECT epoch_ms(max(ts)) AS mx FROM d)
SELECT coalesce("from", 'null') || '#' || coalesce("to", 'null') AS key, start, start + 86400000 AS "end",
       "from", "to", count(*) AS count
FROM s, m
WHERE NOT (start + 86400000 + 100 <= epoch_ms(stream_time)) AND start + 86400000 + 100 <= m.mx
GROUP BY ALL
