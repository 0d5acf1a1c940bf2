WITH d AS (SELECT DISTINCT "partition", "offset", ts, "from", "to" FROM callbacks WHERE type = 'delivered'),
a AS (SELECT max(ts) AS as_of FROM d)
SELECT (epoch_ms(ts) // 86400000) * 86400000 AS start, (epoch_ms(ts) // 86400000) * 86400000 + 86400000 AS "end",
       "from", "to", count(*) AS count
FROM d, a
WHERE d.ts <= a.as_of AND (epoch_ms(ts) // 86400000) * 86400000 > epoch_ms(a.as_of) - 86400100
GROUP BY ALL
