WITH c AS (SELECT DISTINCT * FROM callbacks WHERE type = 'submitted'),
m AS (SELECT DISTINCT * FROM messages)
SELECT c."partition", c."offset", c.key, c.ts, c.externalId AS external_id,
       CASE WHEN EXISTS (SELECT 1 FROM m WHERE m.key = c.key) THEN 'outside_window' ELSE 'no_message' END AS reason
FROM c
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.key = c.key
                  AND epoch_ms(c.ts) BETWEEN epoch_ms(m.ts) - 18000000 AND epoch_ms(m.ts) + 18000000)
