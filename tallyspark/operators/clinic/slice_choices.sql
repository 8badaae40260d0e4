-- Choices of a booking form that occur in the first half of 2025.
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
), slice AS (
  SELECT DISTINCT city_name AS city, clinic_name AS clinic, department_name AS department, doctor_name AS doctor,
         patient_segment AS segment, appointment_channel AS channel
  FROM star WHERE appointment_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
), offered AS (
  SELECT DISTINCT a.city, a.clinic, b.department FROM slice a, (SELECT DISTINCT department FROM slice) b
), doctors AS (
  SELECT o.city, o.clinic, o.department, s.doctor
  FROM offered o JOIN slice s ON s.city = o.city AND s.clinic = o.clinic
  WHERE s.department = o.department OR NOT EXISTS (
    SELECT 1 FROM slice t WHERE t.city = o.city AND t.clinic = o.clinic AND t.department = o.department)
)
SELECT 'city' AS picker, NULL AS city_name, NULL AS clinic_name, NULL AS department_name, city AS value FROM slice
UNION SELECT 'department', NULL, NULL, NULL, department FROM slice
UNION SELECT 'segment', NULL, NULL, NULL, segment FROM slice
UNION SELECT 'channel', NULL, NULL, NULL, channel FROM slice
UNION SELECT 'clinic', city, NULL, NULL, clinic FROM slice
UNION SELECT 'doctor', city, clinic, department, doctor FROM doctors
