-- Per dated stop of a vehicle: its index and days since the previous stop.
SELECT id, vehicle_number, stop_date,
       row_number() OVER w AS stop_index,
       CAST(stop_date - lag(stop_date) OVER w AS INTEGER) AS days_since_previous
FROM stop_ledger
WHERE vehicle_number IS NOT NULL AND stop_date IS NOT NULL
WINDOW w AS (PARTITION BY vehicle_number ORDER BY stop_date, stop_time NULLS FIRST, id)
