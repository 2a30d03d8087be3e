-- Number of stops in the ledger.
SELECT count(*) AS total_stops FROM stop_ledger
