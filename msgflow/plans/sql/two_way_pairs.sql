WITH d AS (SELECT DISTINCT "partition", "offset", "from", "to" FROM callbacks
           WHERE type = 'delivered' AND "from" IS NOT NULL AND "to" IS NOT NULL),
o AS (SELECT "from" AS sender, "to" AS subscriber, count(*) AS delivered FROM d GROUP BY ALL),
i AS (SELECT DISTINCT * FROM inbound WHERE "from" IS NOT NULL AND "to" IS NOT NULL),
b AS (SELECT "to" AS sender, "from" AS subscriber, count(*) AS inbound FROM i GROUP BY ALL),
l AS (SELECT "to" AS sender, "from" AS subscriber, receivedAt AS last_inbound_at,
             row_number() OVER (PARTITION BY "from", "to" ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn
      FROM i WHERE receivedAt IS NOT NULL)
SELECT o.sender, o.subscriber, o.delivered, b.inbound, l.last_inbound_at
FROM o JOIN b USING (sender, subscriber)
LEFT JOIN (SELECT * FROM l WHERE rn = 1) l USING (sender, subscriber)
