WITH c AS (SELECT DISTINCT * FROM callbacks WHERE type = 'submitted'),
m AS (SELECT DISTINCT * FROM messages),
s AS (SELECT c.externalId AS key, c.ts AS ts, c."partition" AS c_partition, c."offset" AS c_offset,
             m."partition" AS m_partition, m."offset" AS m_offset, m."from" AS sender, m.country AS country
      FROM c JOIN m ON c.key = m.key AND epoch_ms(c.ts) BETWEEN epoch_ms(m.ts) - 18000000 AND epoch_ms(m.ts) + 18000000),
d AS (SELECT DISTINCT key, ts FROM callbacks WHERE type = 'delivered'),
r AS (SELECT *, CASE WHEN EXISTS (SELECT 1 FROM d WHERE d.key = s.key
                                  AND epoch_ms(d.ts) BETWEEN epoch_ms(s.ts) - 18000000 AND epoch_ms(s.ts) + 18000000)
                     THEN 1 ELSE 0 END AS delivered FROM s),
g AS (SELECT *, sum(delivered) OVER (PARTITION BY country ORDER BY ts, c_partition, c_offset, m_partition, m_offset
                                     ROWS UNBOUNDED PRECEDING) AS run,
             sum(delivered) OVER (PARTITION BY country) AS total,
             row_number() OVER (PARTITION BY country ORDER BY ts, c_partition, c_offset, m_partition, m_offset) AS nr
      FROM r)
SELECT country, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS submissions, count(DISTINCT sender) AS senders,
       run = total AS ongoing, arg_min(c_partition, nr) AS c_partition, arg_min(c_offset, nr) AS c_offset,
       arg_min(m_partition, nr) AS m_partition, arg_min(m_offset, nr) AS m_offset
FROM g WHERE delivered = 0 GROUP BY country, run, total HAVING count(*) >= 3
