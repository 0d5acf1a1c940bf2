WITH c AS (SELECT DISTINCT * FROM callbacks WHERE type = 'submitted'),
m AS (SELECT DISTINCT * FROM messages),
s AS (SELECT c.externalId AS key, c.ts AS ts, c."partition" AS c_partition, c."offset" AS c_offset,
             m."partition" AS m_partition, m."offset" AS m_offset, m.id AS message_id,
             m."from" AS mfrom, m."to" AS mto, m.country AS country
      FROM c JOIN m ON c.key = m.key AND epoch_ms(c.ts) BETWEEN epoch_ms(m.ts) - 18000000 AND epoch_ms(m.ts) + 18000000),
d AS (SELECT DISTINCT * FROM callbacks WHERE type = 'delivered')
SELECT d."partition", d."offset", d.key, d.ts, d."from", d."to",
       CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.key = d.key) THEN 'outside_window' ELSE 'no_submission' END AS reason
FROM d
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.key = d.key
                  AND epoch_ms(d.ts) BETWEEN epoch_ms(s.ts) - 18000000 AND epoch_ms(s.ts) + 18000000)
