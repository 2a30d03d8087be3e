-- Stops per (country, gender) pair.
SELECT country_name, driver_gender, count(*) AS stop_count FROM stop_ledger
GROUP BY 1, 2 ORDER BY country_name NULLS FIRST, driver_gender NULLS FIRST
