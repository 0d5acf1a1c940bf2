SELECT key AS external_id, count(*) AS receipts, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT "partition", "offset", key, ts FROM callbacks WHERE type = 'delivered' AND key IS NOT NULL)
GROUP BY key HAVING count(*) >= 2
