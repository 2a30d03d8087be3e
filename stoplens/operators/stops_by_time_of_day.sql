-- Stops per part of the day.
WITH g AS (
  SELECT CASE WHEN TRY_CAST(substr(stop_time, 1, 2) AS INTEGER) BETWEEN 5 AND 11 THEN 'Morning' WHEN TRY_CAST(substr(stop_time, 1, 2) AS INTEGER) BETWEEN 12 AND 16 THEN 'Afternoon'
              WHEN TRY_CAST(substr(stop_time, 1, 2) AS INTEGER) BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS time_of_day
  FROM stop_ledger)
SELECT time_of_day, count(*) AS total_stops FROM g GROUP BY 1
ORDER BY total_stops DESC, time_of_day
