WITH c AS (SELECT DISTINCT * FROM callbacks WHERE type = 'submitted'),
m AS (SELECT DISTINCT * FROM messages),
s AS (SELECT c.externalId AS key, c.ts AS ts, c."partition" AS c_partition, c."offset" AS c_offset,
             m."partition" AS m_partition, m."offset" AS m_offset, m.id AS message_id,
             m."from" AS mfrom, m."to" AS mto, m.country AS country
      FROM c JOIN m ON c.key = m.key AND epoch_ms(c.ts) BETWEEN epoch_ms(m.ts) - 18000000 AND epoch_ms(m.ts) + 18000000),
d AS (SELECT DISTINCT * FROM callbacks WHERE type = 'delivered'),
j AS (SELECT s.*, d.ts AS d_ts, d."partition" AS d_partition, d."offset" AS d_offset
      FROM d JOIN s ON d.key = s.key AND epoch_ms(d.ts) BETWEEN epoch_ms(s.ts) - 18000000 AND epoch_ms(s.ts) + 18000000),
pm AS (SELECT country, (epoch_ms(d_ts) // 60000) * 60000 AS start, count(*) AS n FROM j GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY country, start // 86400000 ORDER BY n DESC, start) AS rn FROM pm)
SELECT country, CAST(make_timestamp(start * 1000) AS DATE) AS day, make_timestamp(start * 1000) AT TIME ZONE 'UTC' AS peak_start,
       n AS peak_count
FROM r WHERE rn = 1
