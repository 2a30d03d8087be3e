-- Yearly stops and arrests per country with running totals.
WITH y AS (
  SELECT country_name, year(stop_date) AS stop_year, count(*) AS total_stops, count(*) FILTER (WHERE is_arrested) AS total_arrests
  FROM stop_ledger GROUP BY 1, 2)
SELECT country_name, stop_year, total_stops, total_arrests,
       CAST((20000 * (total_arrests) + (total_stops)) // (2 * (total_stops)) AS DOUBLE) / 100 AS arrest_rate_percent,
       CAST(sum(total_stops) OVER w AS BIGINT) AS cumulative_stops,
       CAST(sum(total_arrests) OVER w AS BIGINT) AS cumulative_arrests
FROM y
WINDOW w AS (PARTITION BY country_name ORDER BY stop_year NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY country_name NULLS FIRST, stop_year NULLS FIRST
