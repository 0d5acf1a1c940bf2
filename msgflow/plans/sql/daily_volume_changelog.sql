WITH d AS (SELECT DISTINCT "partition", "offset", ts, "from", "to" FROM callbacks WHERE type = 'delivered')
SELECT "partition", "offset", coalesce("from", 'null') || '#' || coalesce("to", 'null') AS key, "from", "to",
       (epoch_ms(ts) // 86400000) * 86400000 AS start,
       count(*) OVER (PARTITION BY "from", "to", epoch_ms(ts) // 86400000
                      ORDER BY ts, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM d
