WITH p AS (SELECT DISTINCT "from", "to", coalesce("from", 'null') || '#' || coalesce("to", 'null') AS key FROM callbacks),
k AS (SELECT key, count(*) AS n_pairs FROM p GROUP BY key HAVING count(*) >= 2)
SELECT p.key, p."from", p."to", k.n_pairs FROM p JOIN k USING (key)
