-- Days whose stops differ from the 28 days before by more than three standard deviations.
WITH d AS (
  SELECT country_name, stop_date, count(*)::HUGEINT AS c FROM stop_ledger WHERE stop_date IS NOT NULL GROUP BY ALL
), calendar AS (
  SELECT country_name, unnest(generate_series(min(stop_date), max(stop_date), INTERVAL 1 DAY))::DATE AS stop_date
  FROM d GROUP BY country_name
), filled AS (
  SELECT k.country_name, k.stop_date, coalesce(c, 0) AS c
  FROM calendar k LEFT JOIN d ON k.stop_date = d.stop_date AND k.country_name IS NOT DISTINCT FROM d.country_name
), w AS (
  SELECT *, count(*) OVER b AS n, sum(c) OVER b AS s, sum(c * c) OVER b AS q FROM filled
  WINDOW b AS (PARTITION BY country_name ORDER BY stop_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT country_name, stop_date, c::BIGINT AS stops, s::DOUBLE / 28 AS usual_stops,
       CASE WHEN 28 * q > s * s THEN (28 * c - s)::DOUBLE / sqrt((28 * q - s * s)::DOUBLE) END AS score
FROM w WHERE n = 28 AND (28 * c - s) * (28 * c - s) > 9 * (28 * q - s * s)
