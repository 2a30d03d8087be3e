-- Stops whose outcome text mentions a warning, in any case.
SELECT count(*) FILTER (WHERE contains(lower(stop_outcome), 'warning')) AS total_warnings FROM stop_ledger
