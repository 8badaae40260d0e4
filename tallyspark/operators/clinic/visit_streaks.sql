-- Unbroken runs of months with completed visits per patient.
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
), months AS (
  SELECT patient_id, date_trunc('month', appointment_date) AS month, count(*) AS visits
  FROM parsed
  WHERE appointment_status = 'Completed' AND appointment_booked_at IS NOT NULL AND appointment_scheduled_at IS NOT NULL
    AND appointment_date IS NOT NULL
  GROUP BY ALL
), marked AS (
  SELECT *, lag(month) OVER (PARTITION BY patient_id ORDER BY month) IS DISTINCT FROM month - INTERVAL 1 MONTH AS starts
  FROM months
), numbered AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY patient_id ORDER BY month) AS streak FROM marked
), streaks AS (
  SELECT patient_id, min(month) AS first, max(month) AS last, count(*) AS months, sum(visits) AS visits
  FROM numbered GROUP BY patient_id, streak
)
SELECT patient_id, strftime(first, '%Y-%m') AS first_month, strftime(last, '%Y-%m') AS last_month,
       CAST(months AS INTEGER) AS months, CAST(visits AS BIGINT) AS visits,
       CAST(date_diff('month', last, lead(first) OVER (PARTITION BY patient_id ORDER BY first)) - 1 AS INTEGER) AS months_missed
FROM streaks
