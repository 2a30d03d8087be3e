-- Missing, unreadable and parsed values per parsed field.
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
SELECT column_name, missing, unreadable, parsed FROM (
  SELECT 0 AS pos, 'stop_date' AS column_name, count(*) FILTER (WHERE stop_date IS NULL) AS missing, count(*) FILTER (WHERE stop_date IS NOT NULL AND NOT coalesce((CASE WHEN regexp_full_match(stop_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(stop_date, '%Y-%m-%d') AS DATE) END) IS NOT NULL, FALSE)) AS unreadable, count(*) FILTER (WHERE stop_date IS NOT NULL AND coalesce((CASE WHEN regexp_full_match(stop_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(stop_date, '%Y-%m-%d') AS DATE) END) IS NOT NULL, FALSE)) AS parsed FROM raw
  UNION ALL
  SELECT 1 AS pos, 'stop_time' AS column_name, count(*) FILTER (WHERE stop_time IS NULL) AS missing, count(*) FILTER (WHERE stop_time IS NOT NULL AND NOT coalesce((CASE WHEN regexp_full_match(stop_time, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})') AND TRY_CAST(regexp_extract(stop_time, '^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 1) AS INTEGER) < 24 AND TRY_CAST(regexp_extract(stop_time, '^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 2) AS INTEGER) < 60 AND TRY_CAST(regexp_extract(stop_time, '^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 3) AS INTEGER) < 60 THEN lpad(CAST(TRY_CAST(regexp_extract(stop_time, '^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 1) AS INTEGER) AS VARCHAR), 2, '0') || ':' || lpad(CAST(TRY_CAST(regexp_extract(stop_time, '^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 2) AS INTEGER) AS VARCHAR), 2, '0') || ':' || lpad(CAST(TRY_CAST(regexp_extract(stop_time, '^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 3) AS INTEGER) AS VARCHAR), 2, '0') END) IS NOT NULL, FALSE)) AS unreadable, count(*) FILTER (WHERE stop_time IS NOT NULL AND coalesce((CASE WHEN regexp_full_match(stop_time, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})') AND TRY_CAST(regexp_extract(stop_time, '^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 1) AS INTEGER) < 24 AND TRY_CAST(regexp_extract(stop_time, '^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 2) AS INTEGER) < 60 AND TRY_CAST(regexp_extract(stop_time, '^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 3) AS INTEGER) < 60 THEN lpad(CAST(TRY_CAST(regexp_extract(stop_time, '^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 1) AS INTEGER) AS VARCHAR), 2, '0') || ':' || lpad(CAST(TRY_CAST(regexp_extract(stop_time, '^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 2) AS INTEGER) AS VARCHAR), 2, '0') || ':' || lpad(CAST(TRY_CAST(regexp_extract(stop_time, '^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 3) AS INTEGER) AS VARCHAR), 2, '0') END) IS NOT NULL, FALSE)) AS parsed FROM raw
  UNION ALL
  SELECT 2 AS pos, 'driver_age' AS column_name, count(*) FILTER (WHERE driver_age IS NULL) AS missing, count(*) FILTER (WHERE driver_age IS NOT NULL AND NOT coalesce((TRY_CAST(round(TRY_CAST(driver_age AS DECIMAL(38,18)), 0) AS INTEGER)) IS NOT NULL, FALSE)) AS unreadable, count(*) FILTER (WHERE driver_age IS NOT NULL AND coalesce((TRY_CAST(round(TRY_CAST(driver_age AS DECIMAL(38,18)), 0) AS INTEGER)) IS NOT NULL, FALSE)) AS parsed FROM raw
  UNION ALL
  SELECT 3 AS pos, 'search_conducted' AS column_name, count(*) FILTER (WHERE search_conducted IS NULL) AS missing, count(*) FILTER (WHERE search_conducted IS NOT NULL AND NOT coalesce((lower(trim(search_conducted)) IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0') OR TRY_CAST(lower(trim(search_conducted)) AS DOUBLE) IS NOT NULL), FALSE)) AS unreadable, count(*) FILTER (WHERE search_conducted IS NOT NULL AND coalesce((lower(trim(search_conducted)) IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0') OR TRY_CAST(lower(trim(search_conducted)) AS DOUBLE) IS NOT NULL), FALSE)) AS parsed FROM raw
  UNION ALL
  SELECT 4 AS pos, 'is_arrested' AS column_name, count(*) FILTER (WHERE is_arrested IS NULL) AS missing, count(*) FILTER (WHERE is_arrested IS NOT NULL AND NOT coalesce((lower(trim(is_arrested)) IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0') OR TRY_CAST(lower(trim(is_arrested)) AS DOUBLE) IS NOT NULL), FALSE)) AS unreadable, count(*) FILTER (WHERE is_arrested IS NOT NULL AND coalesce((lower(trim(is_arrested)) IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0') OR TRY_CAST(lower(trim(is_arrested)) AS DOUBLE) IS NOT NULL), FALSE)) AS parsed FROM raw
  UNION ALL
  SELECT 5 AS pos, 'drugs_related_stop' AS column_name, count(*) FILTER (WHERE drugs_related_stop IS NULL) AS missing, count(*) FILTER (WHERE drugs_related_stop IS NOT NULL AND NOT coalesce((lower(trim(drugs_related_stop)) IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0') OR TRY_CAST(lower(trim(drugs_related_stop)) AS DOUBLE) IS NOT NULL), FALSE)) AS unreadable, count(*) FILTER (WHERE drugs_related_stop IS NOT NULL AND coalesce((lower(trim(drugs_related_stop)) IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0') OR TRY_CAST(lower(trim(drugs_related_stop)) AS DOUBLE) IS NOT NULL), FALSE)) AS parsed FROM raw
) ORDER BY pos
