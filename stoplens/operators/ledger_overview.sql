-- Every ledger row, by id.
SELECT id, stop_date, stop_time, country_name, driver_gender, driver_age, driver_race, violation, search_conducted, search_type, stop_outcome, is_arrested, stop_duration, drugs_related_stop, vehicle_number FROM stop_ledger ORDER BY id
