WITH c AS (SELECT DISTINCT * FROM callbacks WHERE type = 'submitted'),
m AS (SELECT DISTINCT * FROM messages),
s AS (SELECT c.externalId AS key, c.ts AS ts, c."partition" AS c_partition, c."offset" AS c_offset,
             m."partition" AS m_partition, m."offset" AS m_offset, m.id AS message_id,
             m."from" AS mfrom, m."to" AS mto, m.country AS country
      FROM c JOIN m ON c.key = m.key AND epoch_ms(c.ts) BETWEEN epoch_ms(m.ts) - 18000000 AND epoch_ms(m.ts) + 18000000),
d AS (SELECT DISTINCT * FROM callbacks WHERE type = 'delivered'),
j AS (SELECT s.*, d.ts AS d_ts, d."partition" AS d_partition, d."offset" AS d_offset
      FROM d JOIN s ON d.key = s.key AND epoch_ms(d.ts) BETWEEN epoch_ms(s.ts) - 18000000 AND epoch_ms(s.ts) + 18000000),
d2 AS (SELECT DISTINCT "partition", "offset", ts, "from", "to" FROM callbacks WHERE type = 'delivered'),
st AS (SELECT *, (epoch_ms(ts) // 86400000) * 86400000 AS start,
             max(ts) OVER (PARTITION BY "partition" ORDER BY "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time FROM d2),
mx AS (SELECT epoch_ms(max(ts)) AS mx FROM d2),
fin AS (SELECT "from", "to", start FROM st, mx
        WHERE NOT (start + 86400000 + 100 <= epoch_ms(stream_time)) AND start + 86400000 + 100 <= mx.mx GROUP BY ALL),
mo AS (SELECT DISTINCT "partition", "offset" FROM inbound WHERE receivedAt IS NOT NULL)
SELECT 'submitted-join' AS stage, (SELECT count(*) FROM s) AS rows
UNION ALL SELECT 'delivered-join', (SELECT count(*) FROM j)
UNION ALL SELECT 'aggregatedBySender', (SELECT count(*) FROM fin)
UNION ALL SELECT 'aggregatedByLastMo', (SELECT count(*) FROM mo)
UNION ALL SELECT 'upsert-lastMo', (SELECT count(*) FROM mo)
