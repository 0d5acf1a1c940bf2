WITH c AS (SELECT DISTINCT * FROM callbacks WHERE type = 'submitted'),
m AS (SELECT DISTINCT * FROM messages),
s AS (SELECT c.externalId AS key, c.ts AS ts, c."partition" AS c_partition, c."offset" AS c_offset,
             m."partition" AS m_partition, m."offset" AS m_offset, m.id AS message_id,
             m."from" AS mfrom, m."to" AS mto, m.country AS country
      FROM c JOIN m ON c.key = m.key AND epoch_ms(c.ts) BETWEEN epoch_ms(m.ts) - 18000000 AND epoch_ms(m.ts) + 18000000),
d AS (SELECT DISTINCT * FROM callbacks WHERE type = 'delivered'),
j AS (SELECT s.*, d.ts AS d_ts, d."partition" AS d_partition, d."offset" AS d_offset
      FROM d JOIN s ON d.key = s.key AND epoch_ms(d.ts) BETWEEN epoch_ms(s.ts) - 18000000 AND epoch_ms(s.ts) + 18000000),
l AS (SELECT country, epoch_ms(d_ts) - epoch_ms(ts) AS v FROM j),
r AS (SELECT country, v, count(*) OVER (PARTITION BY country) AS n,
             count(*) OVER (PARTITION BY country ORDER BY v RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
      FROM l)
SELECT country, count(*) AS n, min(v) AS min_ms, max(v) AS max_ms, avg(v) AS mean_ms, stddev_samp(v) AS stddev_ms,
       min(v) FILTER (WHERE cum * 1000 >= n * 500) AS p50_ms,
       min(v) FILTER (WHERE cum * 1000 >= n * 750) AS p75_ms,
       min(v) FILTER (WHERE cum * 1000 >= n * 950) AS p95_ms,
       min(v) FILTER (WHERE cum * 1000 >= n * 980) AS p98_ms,
       min(v) FILTER (WHERE cum * 1000 >= n * 990) AS p99_ms,
       min(v) FILTER (WHERE cum * 1000 >= n * 999) AS p999_ms
FROM r GROUP BY country
