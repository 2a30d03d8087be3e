-- Stops with a search per country.
SELECT country_name, count(*) AS searches FROM stop_ledger
WHERE search_conducted GROUP BY 1
ORDER BY searches DESC, country_name NULLS FIRST
