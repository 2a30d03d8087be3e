-- The ledger with the most frequent spelling of values that differ only in case or outer white space.
WITH v AS (
  SELECT name, value, count(*) AS n, lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) AS folded
  FROM (UNPIVOT (SELECT country_name, driver_gender, driver_race, violation, stop_outcome, stop_duration, vehicle_number FROM stop_ledger) ON COLUMNS(*) INTO NAME name VALUE value)
  GROUP BY name, value
), m AS (
  SELECT name, value, first_value(value) OVER (PARTITION BY name, folded ORDER BY n DESC, value) AS best FROM v)
SELECT l.id,
       l.stop_date,
       l.stop_time,
       coalesce(m1.best, l.country_name) AS country_name,
       coalesce(m2.best, l.driver_gender) AS driver_gender,
       l.driver_age,
       coalesce(m3.best, l.driver_race) AS driver_race,
       coalesce(m4.best, l.violation) AS violation,
       l.search_conducted,
       l.search_type,
       coalesce(m5.best, l.stop_outcome) AS stop_outcome,
       l.is_arrested,
       coalesce(m6.best, l.stop_duration) AS stop_duration,
       l.drugs_related_stop,
       coalesce(m7.best, l.vehicle_number) AS vehicle_number
FROM stop_ledger l
LEFT JOIN m AS m1 ON m1.name = 'country_name' AND m1.value = l.country_name
LEFT JOIN m AS m2 ON m2.name = 'driver_gender' AND m2.value = l.driver_gender
LEFT JOIN m AS m3 ON m3.name = 'driver_race' AND m3.value = l.driver_race
LEFT JOIN m AS m4 ON m4.name = 'violation' AND m4.value = l.violation
LEFT JOIN m AS m5 ON m5.name = 'stop_outcome' AND m5.value = l.stop_outcome
LEFT JOIN m AS m6 ON m6.name = 'stop_duration' AND m6.value = l.stop_duration
LEFT JOIN m AS m7 ON m7.name = 'vehicle_number' AND m7.value = l.vehicle_number
