-- Stops, arrests and arrest rate per driver age band.
WITH g AS (SELECT CASE WHEN driver_age < 18 THEN 'Under 18' WHEN driver_age BETWEEN 18 AND 25 THEN '18-25' WHEN driver_age BETWEEN 26 AND 40 THEN '26-40' WHEN driver_age BETWEEN 41 AND 60 THEN '41-60' ELSE '60+' END AS age_group, is_arrested FROM stop_ledger)
SELECT age_group, count(*) AS total_stops, count(*) FILTER (WHERE is_arrested) AS total_arrests,
       CAST((20000 * (count(*) FILTER (WHERE is_arrested)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 AS arrest_rate
FROM g GROUP BY age_group
ORDER BY arrest_rate DESC, age_group
