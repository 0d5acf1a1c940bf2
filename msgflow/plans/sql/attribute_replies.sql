WITH i AS (SELECT DISTINCT "partition", "offset", "from", "to", ts FROM inbound),
m AS (SELECT DISTINCT "partition", "offset", "from", "to", ts, id FROM messages),
r AS (SELECT i.*, m."partition" AS m_partition, m."offset" AS m_offset, m.id AS message_id, m.ts AS m_ts,
             row_number() OVER (PARTITION BY i."partition", i."offset"
                                ORDER BY m.ts DESC NULLS LAST, m."partition" DESC, m."offset" DESC) AS rn
      FROM i LEFT JOIN m ON m."from" = i."to" AND m."to" = i."from" AND m.ts <= i.ts)
SELECT "partition", "offset", "from", "to", ts, m_partition, m_offset, message_id, epoch_ms(ts) - epoch_ms(m_ts) AS gap_ms
FROM r WHERE rn = 1
