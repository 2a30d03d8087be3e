-- Stops per observed (year, month, hour).
SELECT year(stop_date) AS year, CAST(month(stop_date) AS BIGINT) AS month,
       CAST(TRY_CAST(substr(stop_time, 1, 2) AS INTEGER) AS BIGINT) AS hour, count(*) AS total_stops
FROM stop_ledger GROUP BY 1, 2, 3
ORDER BY year NULLS FIRST, month NULLS FIRST, hour NULLS FIRST
