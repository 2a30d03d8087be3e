-- Sets of ledger rows equal in all 14 data columns.
SELECT min(id) AS first_id, count(*) AS copies, list_sort(list(id)) AS ids FROM stop_ledger
GROUP BY stop_date, stop_time, country_name, driver_gender, driver_age, driver_race, violation, search_conducted, search_type, stop_outcome, is_arrested, stop_duration, drugs_related_stop, vehicle_number HAVING count(*) >= 2 ORDER BY first_id
