-- Stops per violation among drivers under 25.
SELECT violation, count(*) AS count FROM stop_ledger
WHERE driver_age < 25 GROUP BY violation
ORDER BY count DESC, violation NULLS FIRST
