-- Stops per exact violation text, null violations left out.
SELECT violation, count(*) AS count FROM stop_ledger
WHERE violation IS NOT NULL GROUP BY violation
ORDER BY count DESC, violation
