-- Null values per ledger column, in table order.
SELECT column_name, null_count FROM (
  SELECT 0 AS pos, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_count FROM stop_ledger
  UNION ALL
  SELECT 1 AS pos, 'stop_date' AS column_name, count(*) FILTER (WHERE stop_date IS NULL) AS null_count FROM stop_ledger
  UNION ALL
  SELECT 2 AS pos, 'stop_time' AS column_name, count(*) FILTER (WHERE stop_time IS NULL) AS null_count FROM stop_ledger
  UNION ALL
  SELECT 3 AS pos, 'country_name' AS column_name, count(*) FILTER (WHERE country_name IS NULL) AS null_count FROM stop_ledger
  UNION ALL
  SELECT 4 AS pos, 'driver_gender' AS column_name, count(*) FILTER (WHERE driver_gender IS NULL) AS null_count FROM stop_ledger
  UNION ALL
  SELECT 5 AS pos, 'driver_age' AS column_name, count(*) FILTER (WHERE driver_age IS NULL) AS null_count FROM stop_ledger
  UNION ALL
  SELECT 6 AS pos, 'driver_race' AS column_name, count(*) FILTER (WHERE driver_race IS NULL) AS null_count FROM stop_ledger
  UNION ALL
  SELECT 7 AS pos, 'violation' AS column_name, count(*) FILTER (WHERE violation IS NULL) AS null_count FROM stop_ledger
  UNION ALL
  SELECT 8 AS pos, 'search_conducted' AS column_name, count(*) FILTER (WHERE search_conducted IS NULL) AS null_count FROM stop_ledger
  UNION ALL
  SELECT 9 AS pos, 'search_type' AS column_name, count(*) FILTER (WHERE search_type IS NULL) AS null_count FROM stop_ledger
  UNION ALL
  SELECT 10 AS pos, 'stop_outcome' AS column_name, count(*) FILTER (WHERE stop_outcome IS NULL) AS null_count FROM stop_ledger
  UNION ALL
  SELECT 11 AS pos, 'is_arrested' AS column_name, count(*) FILTER (WHERE is_arrested IS NULL) AS null_count FROM stop_ledger
  UNION ALL
  SELECT 12 AS pos, 'stop_duration' AS column_name, count(*) FILTER (WHERE stop_duration IS NULL) AS null_count FROM stop_ledger
  UNION ALL
  SELECT 13 AS pos, 'drugs_related_stop' AS column_name, count(*) FILTER (WHERE drugs_related_stop IS NULL) AS null_count FROM stop_ledger
  UNION ALL
  SELECT 14 AS pos, 'vehicle_number' AS column_name, count(*) FILTER (WHERE vehicle_number IS NULL) AS null_count FROM stop_ledger
) ORDER BY pos
