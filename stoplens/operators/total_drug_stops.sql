-- Drug-related stops.
SELECT count(*) FILTER (WHERE drugs_related_stop) AS total_drug_stops FROM stop_ledger
