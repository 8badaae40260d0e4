-- Most visits at the same time in each clinic, and the minutes with more visits than rooms.
WITH parsed AS (
  SELECT DISTINCT
    appointment_id,
    CASE WHEN regexp_full_match(appointment_booked_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(replace(appointment_booked_at, 'T', ' ') AS TIMESTAMP) END AS appointment_booked_at,
    CASE WHEN regexp_full_match(appointment_scheduled_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(replace(appointment_scheduled_at, 'T', ' ') AS TIMESTAMP) END AS appointment_scheduled_at,
    CASE WHEN regexp_full_match(appointment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(appointment_date AS DATE) END AS appointment_date,
    patient_id, doctor_id, clinic_id, department_id, city_id, appointment_channel, patient_type,
    appointment_hour, day_of_week, month_name, lead_days, consultation_fee, appointment_status,
    wait_time_minutes, consultation_duration_minutes, satisfaction_score, no_show_risk_score, is_peak_slot
  FROM appointments
), visits AS (
  SELECT clinic_id, appointment_scheduled_at + to_seconds(CAST(round(wait_time_minutes * 60) AS BIGINT)) AS start_at,
         CAST(round(consultation_duration_minutes * 60) AS BIGINT) AS seconds
  FROM parsed
  WHERE appointment_status = 'Completed' AND consultation_duration_minutes > 0 AND isfinite(consultation_duration_minutes)
    AND isfinite(wait_time_minutes) AND appointment_booked_at IS NOT NULL AND appointment_scheduled_at IS NOT NULL
    AND appointment_date IS NOT NULL
), changes AS (
  SELECT clinic_id, start_at AS moment, 1 AS change FROM visits
  UNION ALL SELECT clinic_id, start_at + to_seconds(seconds), -1 FROM visits
), moments AS (
  SELECT clinic_id, moment, sum(change) AS change FROM changes GROUP BY ALL
), loads AS (
  SELECT clinic_id, moment, sum(change) OVER w AS visits, lead(moment) OVER w AS until
  FROM moments WINDOW w AS (PARTITION BY clinic_id ORDER BY moment)
)
SELECT c.clinic_id, c.rooms_count, CAST(coalesce(max(l.visits), 0) AS BIGINT) AS peak_visits,
       arg_min(l.moment, (-l.visits, l.moment)) AS peak_at,
       CAST(coalesce(sum(CASE WHEN l.visits > c.rooms_count THEN date_diff('second', l.moment, l.until) END), 0) AS DOUBLE) / 60 AS minutes_over
FROM clinics c LEFT JOIN loads l ON l.clinic_id = c.clinic_id
GROUP BY c.clinic_id, c.rooms_count
