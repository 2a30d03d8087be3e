-- Stops whose outcome text mentions an arrest, in any case.
SELECT count(*) FILTER (WHERE contains(lower(stop_outcome), 'arrest')) AS total_arrests FROM stop_ledger
