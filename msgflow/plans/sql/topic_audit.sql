WITH r AS (SELECT 'messages' AS source, 'messages' AS topic, "partition", "offset", ts FROM messages
           UNION ALL SELECT 'callbacks', 'callbacks', "partition", "offset", ts FROM callbacks
           UNION ALL SELECT 'inbound', 'messages-mo', "partition", "offset", ts FROM inbound
           UNION ALL SELECT 'raw_records', topic, "partition", "offset", ts FROM raw_records),
d AS (SELECT source, topic, "partition", "offset", epoch_ms(min(ts)) AS ms, count(*) AS n FROM r GROUP BY ALL),
l AS (SELECT *, max(ms) OVER (PARTITION BY source, topic, "partition" ORDER BY "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ms AS lateness FROM d)
SELECT source, topic, "partition", count(*) AS records, sum(n) - count(*) AS copies, min("offset") AS first_offset,
       max("offset") AS last_offset, max("offset") - min("offset") + 1 - count(*) AS missing,
       count(*) FILTER (WHERE lateness > 0) AS late, coalesce(max(lateness) FILTER (WHERE lateness > 0), 0) AS max_lateness_ms
FROM l GROUP BY source, topic, "partition"
