WITH u AS (SELECT id, "from", "to", price, cost, country, ts AS saved_at,
                  row_number() OVER (PARTITION BY id ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn
           FROM messages WHERE id IS NOT NULL)
SELECT id, "from", "to", price, cost, country, saved_at FROM u WHERE rn = 1
UNION ALL
SELECT id, "from", "to", price, cost, country, saved_at FROM message_docs
WHERE id NOT IN (SELECT id FROM messages WHERE id IS NOT NULL)
