-- Top city by revenue, best doctor, busiest department.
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
  SELECT * FROM parsed
  WHERE appointment_booked_at IS NOT NULL AND appointment_scheduled_at IS NOT NULL AND appointment_date IS NOT NULL
), v_city_id AS (
  SELECT city_id, COUNT(*) AS appointments,
         COALESCE(CAST(SUM(CASE WHEN appointment_status = 'Completed' THEN CAST(consultation_fee AS DECIMAL(24, 6)) END) AS DOUBLE), 0.0) AS revenue,
         SUM(CASE WHEN appointment_status = 'Completed' THEN 1 ELSE 0 END) AS completed,
         SUM(CASE WHEN appointment_status = 'No-show' THEN 1 ELSE 0 END) AS no_shows
  FROM visits GROUP BY city_id
), v_doctor_id AS (
  SELECT doctor_id, COUNT(*) AS appointments,
         COALESCE(CAST(SUM(CASE WHEN appointment_status = 'Completed' THEN CAST(consultation_fee AS DECIMAL(24, 6)) END) AS DOUBLE), 0.0) AS revenue,
         SUM(CASE WHEN appointment_status = 'Completed' THEN 1 ELSE 0 END) AS completed,
         SUM(CASE WHEN appointment_status = 'No-show' THEN 1 ELSE 0 END) AS no_shows
  FROM visits GROUP BY doctor_id
), v_department_id AS (
  SELECT department_id, COUNT(*) AS appointments,
         COALESCE(CAST(SUM(CASE WHEN appointment_status = 'Completed' THEN CAST(consultation_fee AS DECIMAL(24, 6)) END) AS DOUBLE), 0.0) AS revenue,
         SUM(CASE WHEN appointment_status = 'Completed' THEN 1 ELSE 0 END) AS completed,
         SUM(CASE WHEN appointment_status = 'No-show' THEN 1 ELSE 0 END) AS no_shows
  FROM visits GROUP BY department_id
)
, c AS (SELECT c.city_name AS name, COALESCE(v.revenue, 0.0) AS revenue FROM cities c LEFT JOIN v_city_id v ON v.city_id = c.city_id)
, d AS (SELECT d.doctor_name AS name, COALESCE(v.completed, 0) AS completed, COALESCE(v.no_shows / v.appointments, 0.0) AS share
        FROM doctors d LEFT JOIN v_doctor_id v ON v.doctor_id = d.doctor_id)
, p AS (SELECT p.department_name AS name, COALESCE(v.appointments, 0) AS appointments
        FROM departments p LEFT JOIN v_department_id v ON v.department_id = p.department_id)
SELECT 'city' AS category, COALESCE((SELECT name FROM c ORDER BY revenue DESC, name LIMIT 1), 'n/a') AS name,
       COALESCE((SELECT revenue FROM c ORDER BY revenue DESC, name LIMIT 1), 0.0) AS value
UNION ALL
SELECT 'doctor', COALESCE((SELECT name FROM d ORDER BY completed DESC, share, name LIMIT 1), 'n/a'),
       COALESCE((SELECT CAST(completed AS DOUBLE) FROM d ORDER BY completed DESC, share, name LIMIT 1), 0.0)
UNION ALL
SELECT 'department', COALESCE((SELECT name FROM p ORDER BY appointments DESC, name LIMIT 1), 'n/a'),
       COALESCE((SELECT CAST(appointments AS DOUBLE) FROM p ORDER BY appointments DESC, name LIMIT 1), 0.0)
