-- Share of drug-related stops per country.
SELECT country_name, count(*) AS total_stops, count(*) FILTER (WHERE drugs_related_stop) AS drug_stops,
       CAST((20000 * (count(*) FILTER (WHERE drugs_related_stop)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 AS drug_rate
FROM stop_ledger GROUP BY 1
ORDER BY drug_rate DESC, country_name NULLS FIRST
