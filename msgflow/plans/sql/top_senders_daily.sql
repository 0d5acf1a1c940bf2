WITH c AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, "from", count(*) AS count
           FROM (SELECT DISTINCT "partition", "offset", ts, "from" FROM callbacks
                 WHERE type = 'delivered' AND "from" IS NOT NULL)
           GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY count DESC, "from") AS rank FROM c)
SELECT day, rank, "from", count FROM r WHERE rank <= 10
