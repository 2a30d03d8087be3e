-- The ten vehicles with the most drug-related stops.
SELECT vehicle_number, count(*) AS stop_count FROM stop_ledger
WHERE drugs_related_stop GROUP BY vehicle_number
ORDER BY stop_count DESC, vehicle_number NULLS FIRST LIMIT 10
