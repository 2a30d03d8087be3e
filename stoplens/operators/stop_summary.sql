-- The prediction summary text per request.
WITH hist AS (SELECT * FROM stop_ledger),
counts AS (
  SELECT driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, vehicle_number, count(*) AS match_count FROM hist GROUP BY ALL),
outcome_mode AS (
  SELECT driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, vehicle_number, stop_outcome AS mode_outcome FROM (
    SELECT driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, vehicle_number, stop_outcome, count(*) AS n FROM hist WHERE stop_outcome IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, vehicle_number ORDER BY n DESC, stop_outcome) = 1),
violation_mode AS (
  SELECT driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, vehicle_number, violation AS mode_violation FROM (
    SELECT driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, vehicle_number, violation, count(*) AS n FROM hist WHERE violation IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, vehicle_number ORDER BY n DESC, violation) = 1),
predicted AS (
  SELECT q.*, coalesce(c.match_count, 0) AS match_count,
         coalesce(o.mode_outcome, 'warning') AS predicted_outcome,
         coalesce(v.mode_violation, 'speeding') AS predicted_violation
  FROM stop_requests q
  LEFT JOIN counts c USING (driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, vehicle_number)
  LEFT JOIN outcome_mode o USING (driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, vehicle_number)
  LEFT JOIN violation_mode v USING (driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, vehicle_number))
SELECT request_id, 'Predicted violation: ' || coalesce(CAST(predicted_violation AS VARCHAR), 'unknown') || '. Predicted outcome: ' || coalesce(CAST(predicted_outcome AS VARCHAR), 'unknown') || '. A ' || coalesce(CAST(driver_age AS VARCHAR), 'unknown') || '-year-old ' || coalesce(CAST(driver_gender AS VARCHAR), 'unknown') || ' driver from ' || coalesce(CAST(country_name AS VARCHAR), 'unknown') || ' was stopped for ' || coalesce(CAST(predicted_violation AS VARCHAR), 'unknown') || ' at ' || coalesce(CAST(strftime(CAST('2000-01-01 ' || stop_time AS TIMESTAMP), '%I:%M %p') AS VARCHAR), 'unknown') || ' on ' || coalesce(CAST(strftime(stop_date, '%B %d, %Y') AS VARCHAR), 'unknown') || '. ' || coalesce(CAST(CASE WHEN search_conducted THEN 'A search was conducted' WHEN NOT search_conducted THEN 'No search was conducted' END AS VARCHAR), 'unknown') || ', and the stop ' || coalesce(CAST(CASE WHEN drugs_related_stop THEN 'was drug-related' WHEN NOT drugs_related_stop THEN 'was not drug-related' END AS VARCHAR), 'unknown') || '. Stop duration: ' || coalesce(CAST(stop_duration AS VARCHAR), 'unknown') || '. Vehicle number: ' || coalesce(CAST(vehicle_number AS VARCHAR), 'unknown') || '.' AS summary FROM predicted
