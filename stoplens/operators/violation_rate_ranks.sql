-- Violation rates with their dense ranks.
WITH r AS (
  SELECT violation, CAST((20000 * (count(*) FILTER (WHERE search_conducted)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 AS search_rate,
         CAST((20000 * (count(*) FILTER (WHERE is_arrested)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 AS arrest_rate
  FROM stop_ledger GROUP BY violation)
SELECT violation, search_rate, arrest_rate,
       CAST(dense_rank() OVER (ORDER BY search_rate DESC) AS BIGINT) AS search_rank,
       CAST(dense_rank() OVER (ORDER BY arrest_rate DESC) AS BIGINT) AS arrest_rank
FROM r ORDER BY violation NULLS FIRST
