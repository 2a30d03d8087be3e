-- Non-null violations per country, null countries left out.
SELECT country_name AS country, count(violation) AS violation_count FROM stop_ledger
WHERE country_name IS NOT NULL GROUP BY country_name
ORDER BY country
