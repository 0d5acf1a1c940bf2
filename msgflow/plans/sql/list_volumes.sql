WITH d AS (SELECT DISTINCT "partition", "offset", ts, "from", "to" FROM callbacks WHERE type = 'delivered'),
v AS (SELECT (epoch_ms(ts) // 86400000) * 86400000 AS start, "from", "to", count(*) AS n FROM d GROUP BY ALL)
SELECT "from", "to", start,
       'key=' || coalesce("from", 'null') || '#' || coalesce("to", 'null') || ' - ' || n::VARCHAR
       || ' window [' || strftime(make_timestamp(start * 1000), '%Y-%m-%dT%H:%M:%SZ')
       || ' - ' || strftime(make_timestamp((start + 86400000) * 1000), '%Y-%m-%dT%H:%M:%SZ')
       || '] count = ' || n::VARCHAR AS line
FROM v
