-- Stops per (country, exact age, gender, race).
SELECT country_name, driver_age, driver_gender, driver_race, count(*) AS count FROM stop_ledger
GROUP BY 1, 2, 3, 4
ORDER BY country_name NULLS FIRST, driver_age NULLS FIRST, driver_gender NULLS FIRST, driver_race NULLS FIRST
