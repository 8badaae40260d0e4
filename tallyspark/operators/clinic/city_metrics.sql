-- Shared measures per city.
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
), star AS (
  SELECT a.*, p.patient_name, p.patient_segment, p.chronic_flag, p.date_of_birth AS birth_text,
         d.doctor_name, d.seniority_level, d.years_experience, d.popularity_score,
         cl.clinic_name, dp.department_name, ct.city_name, ct.traffic_index
  FROM parsed a
  JOIN patients p ON p.patient_id = a.patient_id
  JOIN doctors d ON d.doctor_id = a.doctor_id
  JOIN clinics cl ON cl.clinic_id = a.clinic_id
  JOIN departments dp ON dp.department_id = a.department_id
  JOIN cities ct ON ct.city_id = a.city_id
  WHERE a.appointment_booked_at IS NOT NULL AND a.appointment_scheduled_at IS NOT NULL
    AND a.appointment_date IS NOT NULL
)
, g AS (SELECT city_name, COUNT(*) AS appointments,
         SUM(CASE WHEN appointment_status = 'Completed' THEN 1 ELSE 0 END) AS completed,
         COALESCE(CAST(SUM(CASE WHEN appointment_status = 'Completed' THEN CAST(consultation_fee AS DECIMAL(24, 6)) END) AS DOUBLE), 0.0) AS revenue,
         SUM(CASE WHEN appointment_status = 'No-show' THEN 1 ELSE 0 END) AS no_shows,
         CAST(SUM(CASE WHEN appointment_status = 'Completed' THEN CAST(wait_time_minutes AS DECIMAL(24, 6)) END) AS DOUBLE) AS wait FROM star GROUP BY 1)
SELECT city_name, appointments, CAST(completed AS BIGINT) AS completed, revenue, no_shows / appointments AS no_show_rate,
       CASE WHEN completed = 0 THEN NULL ELSE wait / completed END AS avg_wait
FROM g ORDER BY revenue DESC, city_name
