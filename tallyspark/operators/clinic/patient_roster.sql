-- All patients of the summary with the count of high-risk rows.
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
, g AS (
  SELECT patient_id, MAX(appointment_date) AS last_appointment,
         SUM(CASE WHEN patient_type = 'New' THEN 1 ELSE 0 END) AS new_visits,
         SUM(CASE WHEN patient_type = 'Returning' THEN 1 ELSE 0 END) AS returning_visits,
         SUM(CASE WHEN appointment_status = 'No-show' THEN 1 ELSE 0 END) AS no_show_count,
         COUNT(*) AS total_appointments
  FROM star GROUP BY patient_id)
, ps AS (
SELECT g.patient_id, p.patient_name, p.date_of_birth, g.last_appointment,
       CAST(g.new_visits AS BIGINT) AS new_visits, CAST(g.returning_visits AS BIGINT) AS returning_visits,
       CAST(g.no_show_count AS BIGINT) AS no_show_count, g.total_appointments,
       CAST(COALESCE(trunc(date_diff('day',
            CASE WHEN regexp_full_match(p.date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(p.date_of_birth AS DATE) END,
            DATE '2026-01-01') / 365.25), 0) AS INTEGER) AS age,
       CASE WHEN g.returning_visits > 0 THEN 'Returning' ELSE 'New' END AS patient_type_label,
       CASE WHEN g.no_show_count >= 2 OR g.no_show_count * 100 >= g.total_appointments * 34 THEN 'High Risk' ELSE 'Stable' END AS high_risk_flag
FROM g JOIN patients p ON p.patient_id = g.patient_id)
SELECT patient_id, patient_name, age, patient_type_label, last_appointment, high_risk_flag,
       (SELECT COUNT(*) FROM ps WHERE high_risk_flag = 'High Risk') AS high_risk_total
FROM ps
