-- Stops per (race, exact age, violation), null keys left out.
SELECT driver_race, driver_age, violation, count(*) AS total_violations FROM stop_ledger
WHERE driver_race IS NOT NULL AND driver_age IS NOT NULL AND violation IS NOT NULL
GROUP BY 1, 2, 3
ORDER BY driver_race, total_violations DESC, driver_age, violation
