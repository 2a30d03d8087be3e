-- Per checkpoint post and UTC landing day: files, lines, distinct lines, loads and rejects.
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
marks AS (
  SELECT source_file, line_no, file_time, (CASE WHEN length(country_name) > 100 THEN 'country_name' WHEN length(driver_gender) > 10 THEN 'driver_gender' WHEN length(driver_race) > 50 THEN 'driver_race' WHEN length(violation) > 50 THEN 'violation' WHEN length(coalesce(search_type, 'None')) > 100 THEN 'search_type' WHEN length(stop_outcome) > 50 THEN 'stop_outcome' WHEN length(stop_duration) > 20 THEN 'stop_duration' WHEN length(vehicle_number) > 20 THEN 'vehicle_number' END) IS NOT NULL AS rejected,
         stop_date IS NOT NULL AND (CASE WHEN regexp_full_match(stop_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(stop_date, '%Y-%m-%d') AS DATE) END) IS NULL AS bad_date,
         stop_time IS NOT NULL AND (CASE WHEN regexp_full_match(stop_time, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})') AND TRY_CAST(regexp_extract(stop_time, '^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 1) AS INTEGER) < 24 AND TRY_CAST(regexp_extract(stop_time, '^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 2) AS INTEGER) < 60 AND TRY_CAST(regexp_extract(stop_time, '^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 3) AS INTEGER) < 60 THEN lpad(CAST(TRY_CAST(regexp_extract(stop_time, '^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 1) AS INTEGER) AS VARCHAR), 2, '0') || ':' || lpad(CAST(TRY_CAST(regexp_extract(stop_time, '^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 2) AS INTEGER) AS VARCHAR), 2, '0') || ':' || lpad(CAST(TRY_CAST(regexp_extract(stop_time, '^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 3) AS INTEGER) AS VARCHAR), 2, '0') END) IS NULL AS bad_time
  FROM raw),
per_line AS (
  SELECT source_file, line_no, min(file_time) AS file_time, count(*) AS copies,
         count(*) FILTER (WHERE rejected) AS rejected, count(*) FILTER (WHERE bad_date) AS bad_dates, count(*) FILTER (WHERE bad_time) AS bad_times
  FROM marks GROUP BY 1, 2),
audit AS (
SELECT source_file, min(file_time) AS file_time, CAST(sum(copies) AS BIGINT) AS lines,
       count(*) AS distinct_lines, max(copies) AS deliveries,
       CAST(sum(copies) - sum(rejected) AS BIGINT) AS loaded, CAST(sum(rejected) AS BIGINT) AS rejected,
       CAST(sum(bad_dates) AS BIGINT) AS bad_dates, CAST(sum(bad_times) AS BIGINT) AS bad_times
FROM per_line GROUP BY source_file
)
SELECT CASE WHEN regexp_extract(source_file, '^incoming/([^/]+/[^/]+)/', 1) <> ''
            THEN regexp_extract(source_file, '^incoming/([^/]+/[^/]+)/', 1) END AS checkpoint,
       CAST(file_time AS DATE) AS landing_date, count(*) AS files,
       CAST(sum(lines) AS BIGINT) AS lines, CAST(sum(distinct_lines) AS BIGINT) AS distinct_lines,
       CAST(sum(loaded) AS BIGINT) AS loaded, CAST(sum(rejected) AS BIGINT) AS rejected
FROM audit GROUP BY 1, 2 ORDER BY checkpoint NULLS FIRST, landing_date
