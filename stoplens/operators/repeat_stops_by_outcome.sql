-- Stops followed by another of the same vehicle for the same violation within 365 days.
WITH used AS (
  SELECT lower(regexp_replace(vehicle_number, '^\s+|\s+$', '', 'g')) AS vehicle, violation, stop_outcome, stop_date
  FROM stop_ledger WHERE violation IS NOT NULL AND vehicle_number IS NOT NULL AND stop_date IS NOT NULL
), known AS (SELECT * FROM used WHERE vehicle NOT IN ('', 'unregistered')),
followed AS (SELECT * FROM known WHERE stop_date <= (SELECT max(stop_date) FROM stop_ledger) - 365)
SELECT violation, stop_outcome, count(*) AS stops, count(*) FILTER (WHERE again) AS repeated,
       count(*) FILTER (WHERE again) / count(*) AS repeat_share
FROM (SELECT f.*, EXISTS (SELECT 1 FROM known k WHERE k.vehicle = f.vehicle AND k.violation = f.violation
                          AND k.stop_date > f.stop_date AND k.stop_date <= f.stop_date + 365) AS again FROM followed f)
GROUP BY 1, 2 ORDER BY violation, stop_outcome NULLS FIRST
