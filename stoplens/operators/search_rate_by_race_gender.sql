-- Share of stops with a search per (race, gender) pair.
SELECT driver_race, driver_gender, count(*) AS total_stops, count(*) FILTER (WHERE search_conducted) AS total_searches,
       CAST((20000 * (count(*) FILTER (WHERE search_conducted)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 AS search_rate
FROM stop_ledger GROUP BY 1, 2
ORDER BY search_rate DESC, driver_race NULLS FIRST, driver_gender NULLS FIRST
