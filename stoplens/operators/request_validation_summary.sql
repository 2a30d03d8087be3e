-- Requests per validation result.
WITH validated AS (
  SELECT r.*,
    CASE
      WHEN r.country_name IS NULL OR r.country_name NOT IN (SELECT choice FROM form_choices WHERE field_name = 'country_name') THEN 'country_name'
      WHEN r.driver_gender IS NULL OR r.driver_gender NOT IN (SELECT choice FROM form_choices WHERE field_name = 'driver_gender') THEN 'driver_gender'
      WHEN r.driver_race IS NULL OR r.driver_race NOT IN (SELECT choice FROM form_choices WHERE field_name = 'driver_race') THEN 'driver_race'
      WHEN r.driver_age IS NULL OR r.driver_age NOT BETWEEN 16 AND 100 THEN 'driver_age'
      WHEN r.search_conducted IS NULL THEN 'search_conducted'
      WHEN r.drugs_related_stop IS NULL THEN 'drugs_related_stop'
      WHEN r.stop_duration IS NULL OR r.stop_duration NOT IN (SELECT stop_duration FROM stop_ledger WHERE stop_duration IS NOT NULL) THEN 'stop_duration'
    END AS invalid_reason
  FROM stop_requests r)
SELECT invalid_reason, count(*) AS requests FROM validated GROUP BY 1
ORDER BY requests DESC, invalid_reason NULLS FIRST
