WITH d AS (SELECT DISTINCT "partition", "offset", ts, "from", "to" FROM callbacks WHERE type = 'delivered')
SELECT (epoch_ms(ts) // 86400000) * 86400000 AS start,
       (epoch_ms(ts) // 86400000) * 86400000 + 86400000 AS "end",
       "from", "to", count(*) AS count
FROM d GROUP BY ALL
