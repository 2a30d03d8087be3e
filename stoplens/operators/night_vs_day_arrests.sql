-- Stops, arrests and arrest rate for night and day stops.
WITH g AS (
  SELECT CASE WHEN TRY_CAST(substr(stop_time, 1, 2) AS INTEGER) >= 20 OR TRY_CAST(substr(stop_time, 1, 2) AS INTEGER) < 6 THEN 'Night' ELSE 'Day' END AS time_period, is_arrested
  FROM stop_ledger)
SELECT time_period, count(*) AS total_stops, count(*) FILTER (WHERE is_arrested) AS arrests,
       CAST((20000 * (count(*) FILTER (WHERE is_arrested)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 AS arrest_rate
FROM g GROUP BY 1 ORDER BY time_period
