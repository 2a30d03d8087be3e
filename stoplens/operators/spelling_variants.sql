-- Exact values differing only in case or outer white space.
WITH v AS (
  SELECT 'country_name' AS column_name, country_name AS variant FROM stop_ledger WHERE country_name IS NOT NULL
  UNION ALL
  SELECT 'driver_gender' AS column_name, driver_gender AS variant FROM stop_ledger WHERE driver_gender IS NOT NULL
  UNION ALL
  SELECT 'driver_race' AS column_name, driver_race AS variant FROM stop_ledger WHERE driver_race IS NOT NULL
  UNION ALL
  SELECT 'violation' AS column_name, violation AS variant FROM stop_ledger WHERE violation IS NOT NULL
  UNION ALL
  SELECT 'stop_outcome' AS column_name, stop_outcome AS variant FROM stop_ledger WHERE stop_outcome IS NOT NULL
  UNION ALL
  SELECT 'stop_duration' AS column_name, stop_duration AS variant FROM stop_ledger WHERE stop_duration IS NOT NULL
), counted AS (
  SELECT column_name, variant, lower(regexp_replace(variant, '^\s+|\s+$', '', 'g')) AS folded_value,
         count(*) AS stops
  FROM v GROUP BY 1, 2)
SELECT column_name, folded_value, variant, stops FROM counted
QUALIFY count(*) OVER (PARTITION BY column_name, folded_value) >= 2
ORDER BY column_name, folded_value, variant
