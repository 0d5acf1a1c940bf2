WITH i AS (SELECT *, row_number() OVER (PARTITION BY "from", "to" ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn
           FROM inbound WHERE receivedAt IS NOT NULL)
SELECT coalesce("from", 'null') || '#' || coalesce("to", 'null') AS key, "from", "to", receivedAt AS received_at,
       strftime(receivedAt AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || CASE WHEN epoch_us(receivedAt) % 1000000 = 0 THEN 'Z' WHEN epoch_us(receivedAt) % 1000 = 0 THEN '.' || lpad(((epoch_us(receivedAt) % 1000000) // 1000)::VARCHAR, 3, '0') || 'Z' ELSE '.' || lpad((epoch_us(receivedAt) % 1000000)::VARCHAR, 6, '0') || 'Z' END AS value,
       ts AS updated_at
FROM i WHERE rn = 1
