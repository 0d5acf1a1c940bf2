WITH c AS (SELECT DISTINCT * FROM callbacks WHERE type = 'submitted'),
m AS (SELECT DISTINCT * FROM messages),
s AS (SELECT c.externalId AS key, c.ts AS ts, m.country AS country
      FROM c JOIN m ON c.key = m.key AND epoch_ms(c.ts) BETWEEN epoch_ms(m.ts) - 18000000 AND epoch_ms(m.ts) + 18000000),
d AS (SELECT DISTINCT * FROM callbacks WHERE type = 'delivered'),
o AS (SELECT key, type, row_number() OVER (PARTITION BY key ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn
      FROM (SELECT DISTINCT * FROM callbacks)
      WHERE type IS NOT NULL AND type NOT IN ('submitted', 'delivered') AND key IS NOT NULL)
SELECT s.country, CAST(s.ts AT TIME ZONE 'UTC' AS DATE) AS day, o.type AS final_status, count(*) AS messages
FROM s LEFT JOIN (SELECT * FROM o WHERE rn = 1) o ON o.key = s.key
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.key = s.key
                  AND epoch_ms(d.ts) BETWEEN epoch_ms(s.ts) - 18000000 AND epoch_ms(s.ts) + 18000000)
GROUP BY 1, 2, 3
