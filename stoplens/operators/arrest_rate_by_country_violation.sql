-- Arrest rate per (country, violation) pair.
SELECT country_name, violation, count(*) AS total, count(*) FILTER (WHERE is_arrested) AS arrests,
       CAST((20000 * (count(*) FILTER (WHERE is_arrested)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 AS arrest_rate
FROM stop_ledger GROUP BY 1, 2
ORDER BY country_name NULLS FIRST, arrest_rate DESC, violation NULLS FIRST
