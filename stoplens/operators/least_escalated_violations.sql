-- The five violations with the lowest search, then arrest, rates.
SELECT violation, CAST((20000 * (count(*) FILTER (WHERE search_conducted)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 AS search_rate,
         CAST((20000 * (count(*) FILTER (WHERE is_arrested)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 AS arrest_rate
  FROM stop_ledger GROUP BY violation
ORDER BY search_rate, arrest_rate, violation NULLS FIRST LIMIT 5
