WITH i AS (SELECT *, row_number() OVER (PARTITION BY "from", "to" ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn,
                  max(receivedAt) OVER (PARTITION BY "from", "to") AS max_received
           FROM inbound WHERE receivedAt IS NOT NULL)
SELECT "from", "to", receivedAt AS last_arrival, max_received FROM i WHERE rn = 1 AND receivedAt <> max_received
