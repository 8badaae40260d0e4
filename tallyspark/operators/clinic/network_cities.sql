-- Per tracked city: clinics, doctors, patients, appointments, revenue and marker sizes.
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
), coords(city_name, lat, lon) AS (
  VALUES ('Corvella', 12.40, 44.10), ('Dunmarsh', 13.25, 45.80), ('Eastwyn', 14.05, 46.35),
         ('Falloway', 12.90, 47.20), ('Glenhaven', 13.60, 44.75)
), v_city_id AS (
  SELECT city_id, COUNT(*) AS appointments,
         COALESCE(CAST(SUM(CASE WHEN appointment_status = 'Completed' THEN CAST(consultation_fee AS DECIMAL(24, 6)) END) AS DOUBLE), 0.0) AS revenue,
         SUM(CASE WHEN appointment_status = 'Completed' THEN 1 ELSE 0 END) AS completed,
         SUM(CASE WHEN appointment_status = 'No-show' THEN 1 ELSE 0 END) AS no_shows
  FROM visits GROUP BY city_id
), nc AS (
  SELECT c.city_id, c.city_name,
         (SELECT COUNT(*) FROM clinics k WHERE k.city_id = c.city_id) AS clinics_count,
         (SELECT COUNT(*) FROM doctors d JOIN clinics k ON k.clinic_id = d.clinic_id WHERE k.city_id = c.city_id) AS doctors_count,
         (SELECT COUNT(*) FROM patients p WHERE p.city_id = c.city_id) AS patients_count,
         COALESCE(v.appointments, 0) AS appointments, COALESCE(v.revenue, 0.0) AS revenue,
         CAST(co.lat AS DOUBLE) AS lat, CAST(co.lon AS DOUBLE) AS lon
  FROM cities c JOIN coords co ON co.city_name = c.city_name
  LEFT JOIN v_city_id v ON v.city_id = c.city_id
)
SELECT city_id, city_name, clinics_count, doctors_count, patients_count, appointments, revenue, lat, lon,
       CAST(6 * greatest(doctors_count, 1) AS BIGINT) AS marker_size,
       CAST(greatest(10 * appointments, 5000) AS BIGINT) AS radius
FROM nc ORDER BY revenue DESC, city_name
