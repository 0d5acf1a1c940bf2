WITH c AS (SELECT DISTINCT * FROM callbacks WHERE type = 'submitted'),
m AS (SELECT DISTINCT * FROM messages),
s AS (SELECT c.externalId AS key, c.ts AS ts, c."partition" AS c_partition, c."offset" AS c_offset,
             m."partition" AS m_partition, m."offset" AS m_offset, m.id AS message_id,
             m."from" AS mfrom, m."to" AS mto, m.country AS country
      FROM c JOIN m ON c.key = m.key AND epoch_ms(c.ts) BETWEEN epoch_ms(m.ts) - 18000000 AND epoch_ms(m.ts) + 18000000),
d AS (SELECT DISTINCT * FROM callbacks WHERE type = 'delivered'),
j AS (SELECT s.*, d.ts AS d_ts, d."partition" AS d_partition, d."offset" AS d_offset
      FROM d JOIN s ON d.key = s.key AND epoch_ms(d.ts) BETWEEN epoch_ms(s.ts) - 18000000 AND epoch_ms(s.ts) + 18000000),
sa AS (SELECT DISTINCT m_partition, m_offset FROM s),
da AS (SELECT DISTINCT m_partition, m_offset FROM j)
SELECT m.country, CAST(m.ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS messages,
       count(sa.m_offset) AS submitted, count(da.m_offset) AS delivered,
       count(da.m_offset) / count(*) AS delivery_rate
FROM m LEFT JOIN sa ON sa.m_partition = m."partition" AND sa.m_offset = m."offset"
       LEFT JOIN da ON da.m_partition = m."partition" AND da.m_offset = m."offset"
GROUP BY 1, 2
