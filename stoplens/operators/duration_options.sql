-- Distinct durations with the first id that held each.
SELECT stop_duration, min(id) AS first_seen_id FROM stop_ledger
WHERE stop_duration IS NOT NULL GROUP BY 1 ORDER BY first_seen_id
