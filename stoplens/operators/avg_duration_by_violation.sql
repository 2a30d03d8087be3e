-- Mean leading number of the duration label per violation.
SELECT violation, avg(CASE WHEN stop_duration IS NULL THEN NULL ELSE coalesce(TRY_CAST(regexp_extract(stop_duration, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)', 1) AS DOUBLE), 0.0) END) AS avg_duration FROM stop_ledger
GROUP BY violation ORDER BY avg_duration DESC NULLS LAST, violation NULLS FIRST
