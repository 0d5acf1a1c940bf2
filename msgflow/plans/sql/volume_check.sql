WITH d AS (SELECT DISTINCT "partition", "offset", ts, "from", "to" FROM callbacks WHERE type = 'delivered'),
q AS (SELECT * FROM lookup_requests WHERE kind = 'volume-check'),
n AS (SELECT q.request_id, count(d.ts) AS c
      FROM q LEFT JOIN d ON d."from" = q."from" AND d."to" = q."to"
                        AND epoch_ms(d.ts) >= (epoch_ms(q.as_of) // 86400000) * 86400000 AND d.ts <= q.as_of
      GROUP BY q.request_id)
SELECT q.request_id, q."from", q."to", q.as_of, CASE WHEN n.c > 0 THEN n.c END AS volume
FROM q JOIN n USING (request_id)
