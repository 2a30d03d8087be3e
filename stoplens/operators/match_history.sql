-- Ledger rows matching at least one request on the six keys.
SELECT l.id, l.stop_date, l.stop_time, l.country_name, l.driver_gender, l.driver_age, l.driver_race, l.violation, l.search_conducted, l.search_type, l.stop_outcome, l.is_arrested, l.stop_duration, l.drugs_related_stop, l.vehicle_number FROM stop_ledger l
WHERE EXISTS (SELECT 1 FROM stop_requests r WHERE l.driver_gender = r.driver_gender AND l.driver_age = r.driver_age AND l.search_conducted = r.search_conducted AND l.stop_duration = r.stop_duration AND l.drugs_related_stop = r.drugs_related_stop AND l.vehicle_number = r.vehicle_number)
