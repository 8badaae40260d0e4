-- Up to three rule-based reasons for every Scheduled star row.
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
, r AS (
  SELECT appointment_id,
         list_filter([CASE WHEN patient_type = 'New' THEN 'New patient' END,
                      CASE WHEN appointment_hour IN (9, 18) THEN 'Edge hour' END,
                      CASE WHEN lead_days >= 10 THEN 'Long lead time' END,
                      CASE WHEN patient_segment = 'Price Sensitive' THEN 'Price Sensitive segment' END,
                      CASE WHEN patient_segment = 'Young Professionals' THEN 'Young Professionals segment' END,
                      CASE WHEN chronic_flag = 1 THEN 'Chronic patient' END], lambda x: x IS NOT NULL) AS applying
  FROM star WHERE appointment_status = 'Scheduled')
SELECT appointment_id,
       CASE WHEN len(applying) = 0 THEN 'General context' ELSE array_to_string(applying[1:3], '; ') END AS reasons,
       CAST(len(applying) AS INTEGER) AS reason_count
FROM r
