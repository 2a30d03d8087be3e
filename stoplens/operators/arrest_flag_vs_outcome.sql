-- Stops per (arrest flag, outcome text mentions arrest) pair.
SELECT is_arrested, contains(lower(stop_outcome), 'arrest') AS text_says_arrest, count(*) AS stops
FROM stop_ledger GROUP BY 1, 2
ORDER BY is_arrested NULLS FIRST, text_says_arrest NULLS FIRST
