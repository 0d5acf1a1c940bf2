SELECT id, count(*) AS records, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT {'f': "from", 't': "to", 'p': price, 'c': cost, 'n': country}) = 1 AS same_payload
FROM (SELECT DISTINCT * FROM messages WHERE id IS NOT NULL)
GROUP BY id HAVING count(*) >= 2
