-- Days between stop and file landing per cleaned country (late means over 14 days).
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
),
clean AS (
  SELECT source_file, line_no, file_time,
    CASE WHEN regexp_full_match(stop_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(stop_date, '%Y-%m-%d') AS DATE) END AS stop_date,
    CASE WHEN regexp_full_match(stop_time, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})') AND TRY_CAST(regexp_extract(stop_time, '^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 1) AS INTEGER) < 24 AND TRY_CAST(regexp_extract(stop_time, '^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 2) AS INTEGER) < 60 AND TRY_CAST(regexp_extract(stop_time, '^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 3) AS INTEGER) < 60 THEN lpad(CAST(TRY_CAST(regexp_extract(stop_time, '^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 1) AS INTEGER) AS VARCHAR), 2, '0') || ':' || lpad(CAST(TRY_CAST(regexp_extract(stop_time, '^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 2) AS INTEGER) AS VARCHAR), 2, '0') || ':' || lpad(CAST(TRY_CAST(regexp_extract(stop_time, '^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 3) AS INTEGER) AS VARCHAR), 2, '0') END AS stop_time,
    country_name, driver_gender,
    TRY_CAST(round(TRY_CAST(driver_age AS DECIMAL(38,18)), 0) AS INTEGER) AS driver_age,
    driver_race, violation,
    CASE WHEN lower(trim(search_conducted)) IN ('true', 't', 'yes', 'y', '1') THEN TRUE WHEN lower(trim(search_conducted)) IN ('false', 'f', 'no', 'n', '0') THEN FALSE WHEN TRY_CAST(lower(trim(search_conducted)) AS DOUBLE) IS NOT NULL THEN TRY_CAST(lower(trim(search_conducted)) AS DOUBLE) <> 0 ELSE TRUE END AS search_conducted,
    coalesce(search_type, 'None') AS search_type,
    stop_outcome,
    CASE WHEN lower(trim(is_arrested)) IN ('true', 't', 'yes', 'y', '1') THEN TRUE WHEN lower(trim(is_arrested)) IN ('false', 'f', 'no', 'n', '0') THEN FALSE WHEN TRY_CAST(lower(trim(is_arrested)) AS DOUBLE) IS NOT NULL THEN TRY_CAST(lower(trim(is_arrested)) AS DOUBLE) <> 0 ELSE TRUE END AS is_arrested,
    stop_duration,
    CASE WHEN lower(trim(drugs_related_stop)) IN ('true', 't', 'yes', 'y', '1') THEN TRUE WHEN lower(trim(drugs_related_stop)) IN ('false', 'f', 'no', 'n', '0') THEN FALSE WHEN TRY_CAST(lower(trim(drugs_related_stop)) AS DOUBLE) IS NOT NULL THEN TRY_CAST(lower(trim(drugs_related_stop)) AS DOUBLE) <> 0 ELSE TRUE END AS drugs_related_stop,
    vehicle_number
  FROM raw
),
lags AS (
  SELECT country_name, CAST(CAST(file_time AS DATE) - stop_date AS BIGINT) AS lag_days
  FROM clean WHERE stop_date IS NOT NULL)
SELECT country_name, count(*) AS lines, count(*) FILTER (WHERE lag_days > 14) AS late_lines,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days, avg(lag_days) AS mean_lag_days
FROM lags GROUP BY country_name ORDER BY country_name NULLS FIRST
