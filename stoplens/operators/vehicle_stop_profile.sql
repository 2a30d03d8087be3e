-- Per vehicle: stops, flags, date span and distinct countries.
SELECT vehicle_number, count(*) AS stops, count(*) FILTER (WHERE search_conducted) AS searches,
       count(*) FILTER (WHERE drugs_related_stop) AS drug_stops, count(*) FILTER (WHERE is_arrested) AS arrests,
       min(stop_date) AS first_stop_date, max(stop_date) AS last_stop_date,
       count(DISTINCT country_name) AS countries
FROM stop_ledger WHERE vehicle_number IS NOT NULL GROUP BY vehicle_number ORDER BY vehicle_number
