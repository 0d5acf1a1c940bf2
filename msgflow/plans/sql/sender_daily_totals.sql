SELECT "from", CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) FILTER (WHERE type = 'submitted') AS submitted,
       count(*) FILTER (WHERE type = 'delivered') AS delivered,
       count(DISTINCT "to") FILTER (WHERE type = 'delivered') AS recipients
FROM (SELECT DISTINCT "partition", "offset", ts, type, "from", "to" FROM callbacks
      WHERE type IN ('submitted', 'delivered'))
GROUP BY 1, 2
