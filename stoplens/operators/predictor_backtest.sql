-- Lookup-predictor accuracy on stops with ids divisible by 10, predicted from the rest.
WITH held AS (
  SELECT driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, vehicle_number, stop_outcome AS true_outcome, violation AS true_violation
  FROM stop_ledger WHERE id % 10 = 0),
history AS (SELECT * FROM stop_ledger WHERE id % 10 <> 0),
hist AS (SELECT * FROM history),
counts AS (
  SELECT driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, vehicle_number, count(*) AS match_count FROM hist GROUP BY ALL),
outcome_mode AS (
  SELECT driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, vehicle_number, stop_outcome AS mode_outcome FROM (
    SELECT driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, vehicle_number, stop_outcome, count(*) AS n FROM hist WHERE stop_outcome IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, vehicle_number ORDER BY n DESC, stop_outcome) = 1),
violation_mode AS (
  SELECT driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, vehicle_number, violation AS mode_violation FROM (
    SELECT driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, vehicle_number, violation, count(*) AS n FROM hist WHERE violation IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, vehicle_number ORDER BY n DESC, violation) = 1),
predicted AS (
  SELECT q.*, coalesce(c.match_count, 0) AS match_count,
         coalesce(o.mode_outcome, 'warning') AS predicted_outcome,
         coalesce(v.mode_violation, 'speeding') AS predicted_violation
  FROM held q
  LEFT JOIN counts c USING (driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, vehicle_number)
  LEFT JOIN outcome_mode o USING (driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, vehicle_number)
  LEFT JOIN violation_mode v USING (driver_gender, driver_age, search_conducted, stop_duration, drugs_related_stop, vehicle_number))
SELECT count(*) AS held_out, count(*) FILTER (WHERE match_count > 0) AS matched,
       count(*) FILTER (WHERE predicted_outcome = true_outcome) AS outcome_hits,
       count(*) FILTER (WHERE predicted_violation = true_violation) AS violation_hits,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE predicted_outcome = true_outcome) / count(*) END AS outcome_accuracy,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE predicted_violation = true_violation) / count(*) END AS violation_accuracy
FROM predicted
