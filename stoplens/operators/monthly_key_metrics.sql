-- Headline metrics per country and calendar month.
SELECT country_name, CAST(date_trunc('month', stop_date) AS DATE) AS stop_month,
       count(*) AS total_stops,
       count(*) FILTER (WHERE contains(lower(stop_outcome), 'arrest')) AS total_arrests,
       count(*) FILTER (WHERE contains(lower(stop_outcome), 'warning')) AS total_warnings,
       count(*) FILTER (WHERE drugs_related_stop) AS total_drug_stops
FROM stop_ledger
GROUP BY 1, 2
ORDER BY country_name NULLS FIRST, stop_month NULLS FIRST
