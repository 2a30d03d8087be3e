-- Headline metrics over the whole ledger.
SELECT count(*) AS total_stops,
       count(*) FILTER (WHERE contains(lower(stop_outcome), 'arrest')) AS total_arrests,
       count(*) FILTER (WHERE contains(lower(stop_outcome), 'warning')) AS total_warnings,
       count(*) FILTER (WHERE drugs_related_stop) AS total_drug_stops
FROM stop_ledger
