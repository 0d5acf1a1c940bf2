WITH k AS (SELECT DISTINCT coalesce("from", 'null') || '#' || coalesce("to", 'null') AS key FROM messages),
p AS (SELECT key, CASE WHEN regexp_replace(key, '#+$', '') = '' THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(key, '#+$', ''), '#') END AS parts FROM k)
SELECT key, parts, len(parts)::INTEGER AS n_parts, len(parts) = 2 AS ok FROM p
