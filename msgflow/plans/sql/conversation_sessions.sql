WITH r AS (SELECT "from" AS sender, "to" AS subscriber, ts, 1 AS sent
           FROM (SELECT DISTINCT "partition", "offset", ts, "from", "to" FROM messages)
           UNION ALL
           SELECT "to", "from", ts, 0 FROM (SELECT DISTINCT "partition", "offset", ts, "from", "to" FROM inbound)),
g AS (SELECT *, epoch_ms(ts) - epoch_ms(lag(ts) OVER (PARTITION BY sender, subscriber ORDER BY ts)) AS gap
      FROM r WHERE sender IS NOT NULL AND subscriber IS NOT NULL),
n AS (SELECT *, sum(CASE WHEN gap <= 86400000 THEN 0 ELSE 1 END)
                OVER (PARTITION BY sender, subscriber ORDER BY ts RANGE UNBOUNDED PRECEDING) AS nr FROM g)
SELECT sender, subscriber, min(ts) AS started_at, max(ts) AS ended_at, sum(sent) AS outbound, sum(1 - sent) AS inbound
FROM n GROUP BY sender, subscriber, nr
