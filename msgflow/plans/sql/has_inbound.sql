WITH q AS (SELECT * FROM lookup_requests WHERE kind = 'last-mo-check'),
c AS (SELECT q.request_id, i.receivedAt,
             row_number() OVER (PARTITION BY q.request_id ORDER BY i.ts DESC, i."partition" DESC, i."offset" DESC) AS rn
      FROM q JOIN inbound i ON i."from" = q."from" AND i."to" = q."to" AND i.ts <= q.as_of
      WHERE i.receivedAt IS NOT NULL)
SELECT q.request_id, q."from", q."to", q.as_of, c.request_id IS NOT NULL AS has_inbound, c.receivedAt AS received_at
FROM q LEFT JOIN (SELECT * FROM c WHERE rn = 1) c USING (request_id)
