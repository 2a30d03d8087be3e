-- One to three conditions that each raise the share of arrests, to at least twice the usual one.
WITH c AS (
  SELECT row_number() OVER () AS r, coalesce(is_arrested, false) AS hit, unnest(list_filter([
    'country_name=' || country_name, 'driver_gender=' || driver_gender, 'driver_race=' || driver_race,
    'violation=' || violation, 'stop_duration=' || stop_duration, 'search_conducted=' || search_conducted::VARCHAR,
    'drugs_related_stop=' || drugs_related_stop::VARCHAR,
    'age_group=' || CASE WHEN driver_age < 18 THEN 'Under 18' WHEN driver_age BETWEEN 18 AND 25 THEN '18-25'
      WHEN driver_age BETWEEN 26 AND 40 THEN '26-40' WHEN driver_age BETWEEN 41 AND 60 THEN '41-60' ELSE '60+' END,
    'time_of_day=' || CASE WHEN try_cast(stop_time[1:2] AS INT) BETWEEN 5 AND 11 THEN 'Morning'
      WHEN try_cast(stop_time[1:2] AS INT) BETWEEN 12 AND 16 THEN 'Afternoon'
      WHEN try_cast(stop_time[1:2] AS INT) BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END
  ], lambda x: x IS NOT NULL)) AS cond FROM stop_ledger
), p AS (
  SELECT [cond] AS conditions, count(*) AS stops, count_if(hit) AS arrests FROM c GROUP BY 1
  UNION ALL
  SELECT [x.cond, y.cond], count(*), count_if(x.hit) FROM c x JOIN c y ON x.r = y.r AND x.cond < y.cond GROUP BY 1
  UNION ALL
  SELECT [x.cond, y.cond, z.cond], count(*), count_if(x.hit)
  FROM c x JOIN c y ON x.r = y.r AND x.cond < y.cond JOIN c z ON y.r = z.r AND y.cond < z.cond GROUP BY 1
), f AS (
  SELECT p.*, t.* FROM p, (SELECT count(*) AS n, count_if(is_arrested) AS a FROM stop_ledger) t WHERE 100 * stops >= n)
SELECT conditions, stops::BIGINT AS stops, arrests::BIGINT AS arrests, (arrests / stops) / (a / n) AS lift FROM f
WHERE a > 0 AND arrests * n >= 2 * a * stops AND NOT EXISTS (
  SELECT 1 FROM f g WHERE len(g.conditions) = len(f.conditions) - 1 AND list_has_all(f.conditions, g.conditions)
  AND g.arrests * f.stops >= f.arrests * g.stops)
