WITH m AS (SELECT DISTINCT "partition", "offset", country FROM messages WHERE country IS NOT NULL),
u AS (SELECT country, count(*) AS records FROM m WHERE country NOT IN (SELECT name FROM countries) GROUP BY country)
SELECT u.country, u.records, c.name AS match
FROM u LEFT JOIN countries c
  ON lower(upper(regexp_replace(u.country, '^\s+|\s+$', '', 'g'))) = lower(upper(regexp_replace(c.name, '^\s+|\s+$', '', 'g')))
