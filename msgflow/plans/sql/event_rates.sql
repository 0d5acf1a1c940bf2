WITH c AS (SELECT DISTINCT * FROM callbacks),
m AS (SELECT DISTINCT * FROM messages),
i AS (SELECT DISTINCT * FROM inbound),
s2 AS (SELECT cc.externalId AS key, cc.ts FROM (SELECT * FROM c WHERE type = 'submitted') cc
       JOIN m ON cc.key = m.key AND epoch_ms(cc.ts) BETWEEN epoch_ms(m.ts) - 18000000 AND epoch_ms(m.ts) + 18000000),
j AS (SELECT d.ts FROM (SELECT * FROM c WHERE type = 'delivered') d
      JOIN s2 ON d.key = s2.key AND epoch_ms(d.ts) BETWEEN epoch_ms(s2.ts) - 18000000 AND epoch_ms(s2.ts) + 18000000),
rows AS (SELECT 'messages' AS stage, ts FROM m UNION ALL SELECT 'callbacks', ts FROM c
         UNION ALL SELECT 'messages-mo', ts FROM i UNION ALL SELECT 'submitted-join', ts FROM s2
         UNION ALL SELECT 'delivered-join', ts FROM j),
b AS (SELECT stage, (epoch_ms(ts) // 10000) * 10000 AS b, count(*) AS count FROM rows GROUP BY ALL)
SELECT stage, make_timestamp(b * 1000) AT TIME ZONE 'UTC' AS bucket_start, count, count / 10.0 AS rate,
       sum(count) OVER (PARTITION BY stage ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / ((b + 10000 - min(b) OVER (PARTITION BY stage)) / 1000.0) AS mean_rate
FROM b
