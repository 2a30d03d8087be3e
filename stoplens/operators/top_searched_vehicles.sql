-- The ten vehicles searched most often.
SELECT vehicle_number, count(*) AS search_count FROM stop_ledger
WHERE search_conducted GROUP BY vehicle_number
ORDER BY search_count DESC, vehicle_number NULLS FIRST LIMIT 10
