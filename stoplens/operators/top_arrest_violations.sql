-- The five violations with the highest arrest rates.
SELECT violation, count(*) AS total, count(*) FILTER (WHERE is_arrested) AS arrests,
       CAST((20000 * (count(*) FILTER (WHERE is_arrested)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 AS arrest_rate
FROM stop_ledger GROUP BY violation
ORDER BY arrest_rate DESC, violation NULLS FIRST LIMIT 5
