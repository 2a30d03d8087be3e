-- Stops per exact driver gender, null genders left out.
SELECT driver_gender AS gender, count(*) AS count FROM stop_ledger
WHERE driver_gender IS NOT NULL GROUP BY driver_gender
ORDER BY count DESC, gender
