WITH i AS (SELECT *, row_number() OVER (PARTITION BY "from", "to" ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn
           FROM inbound WHERE receivedAt IS NOT NULL),
a AS (SELECT max(ts) AS as_of FROM inbound)
SELECT coalesce("from", 'null') || '#' || coalesce("to", 'null') AS id, "from", "to",
       epoch_ms(receivedAt) AS received_at_ms, receivedAt + INTERVAL 60 SECOND AS expires_at
FROM i, a WHERE rn = 1 AND receivedAt + INTERVAL 60 SECOND > a.as_of
