-- Per city: doctors, patients, revenue and the department with most appointments.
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
)
, pd AS (
  SELECT v.city_id, dp.department_name, COUNT(*) AS n FROM visits v JOIN departments dp ON dp.department_id = v.department_id
  GROUP BY 1, 2
), best AS (
  SELECT city_id, department_name FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY city_id ORDER BY n DESC, department_name) AS r FROM pd) WHERE r = 1
)
SELECT c.city_name,
       (SELECT COUNT(*) FROM doctors d JOIN clinics k ON k.clinic_id = d.clinic_id WHERE k.city_id = c.city_id) AS doctors_count,
       (SELECT COUNT(*) FROM patients p WHERE p.city_id = c.city_id) AS patients_count,
       COALESCE(v.revenue, 0.0) AS revenue,
       COALESCE(b.department_name, 'n/a') AS best_department
FROM cities c LEFT JOIN v_city_id v ON v.city_id = c.city_id LEFT JOIN best b ON b.city_id = c.city_id
ORDER BY revenue DESC, c.city_name
