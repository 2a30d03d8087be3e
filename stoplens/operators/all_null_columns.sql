-- Raw CSV columns without any value.
WITH raw AS (
  SELECT source_file, line_no, timezone('UTC', file_time) AS file_time,
    CASE WHEN stop_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE stop_date END AS stop_date,
    CASE WHEN stop_time IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE stop_time END AS stop_time,
    CASE WHEN country_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE country_name END AS country_name,
    CASE WHEN driver_gender IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE driver_gender END AS driver_gender,
    CASE WHEN driver_age_raw IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE driver_age_raw END AS driver_age_raw,
    CASE WHEN driver_age IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE driver_age END AS driver_age,
    CASE WHEN driver_race IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE driver_race END AS driver_race,
    CASE WHEN violation_raw IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE violation_raw END AS violation_raw,
    CASE WHEN violation IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE violation END AS violation,
    CASE WHEN search_conducted IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE search_conducted END AS search_conducted,
    CASE WHEN search_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE search_type END AS search_type,
    CASE WHEN stop_outcome IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE stop_outcome END AS stop_outcome,
    CASE WHEN is_arrested IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE is_arrested END AS is_arrested,
    CASE WHEN stop_duration IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE stop_duration END AS stop_duration,
    CASE WHEN drugs_related_stop IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE drugs_related_stop END AS drugs_related_stop,
    CASE WHEN vehicle_number IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE vehicle_number END AS vehicle_number,
    CASE WHEN notes IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE notes END AS notes
  FROM stop_log_raw
)
SELECT column_name FROM (
  SELECT 0 AS pos, 'stop_date' AS column_name, count(stop_date) AS present FROM raw
  UNION ALL
  SELECT 1 AS pos, 'stop_time' AS column_name, count(stop_time) AS present FROM raw
  UNION ALL
  SELECT 2 AS pos, 'country_name' AS column_name, count(country_name) AS present FROM raw
  UNION ALL
  SELECT 3 AS pos, 'driver_gender' AS column_name, count(driver_gender) AS present FROM raw
  UNION ALL
  SELECT 4 AS pos, 'driver_age_raw' AS column_name, count(driver_age_raw) AS present FROM raw
  UNION ALL
  SELECT 5 AS pos, 'driver_age' AS column_name, count(driver_age) AS present FROM raw
  UNION ALL
  SELECT 6 AS pos, 'driver_race' AS column_name, count(driver_race) AS present FROM raw
  UNION ALL
  SELECT 7 AS pos, 'violation_raw' AS column_name, count(violation_raw) AS present FROM raw
  UNION ALL
  SELECT 8 AS pos, 'violation' AS column_name, count(violation) AS present FROM raw
  UNION ALL
  SELECT 9 AS pos, 'search_conducted' AS column_name, count(search_conducted) AS present FROM raw
  UNION ALL
  SELECT 10 AS pos, 'search_type' AS column_name, count(search_type) AS present FROM raw
  UNION ALL
  SELECT 11 AS pos, 'stop_outcome' AS column_name, count(stop_outcome) AS present FROM raw
  UNION ALL
  SELECT 12 AS pos, 'is_arrested' AS column_name, count(is_arrested) AS present FROM raw
  UNION ALL
  SELECT 13 AS pos, 'stop_duration' AS column_name, count(stop_duration) AS present FROM raw
  UNION ALL
  SELECT 14 AS pos, 'drugs_related_stop' AS column_name, count(drugs_related_stop) AS present FROM raw
  UNION ALL
  SELECT 15 AS pos, 'vehicle_number' AS column_name, count(vehicle_number) AS present FROM raw
  UNION ALL
  SELECT 16 AS pos, 'notes' AS column_name, count(notes) AS present FROM raw
) WHERE present = 0 ORDER BY pos
