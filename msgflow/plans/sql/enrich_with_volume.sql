WITH c AS (SELECT DISTINCT "partition", "offset", ts, "from", "to", type FROM callbacks),
r AS (SELECT *, sum(CASE WHEN type = 'delivered' THEN 1 ELSE 0 END)
                  OVER (PARTITION BY "from", "to", epoch_ms(ts) // 86400000
                        ORDER BY ts, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
      FROM c)
SELECT "partition", "offset", "from", "to", type, ts, CASE WHEN n > 0 THEN n END AS volume FROM r
