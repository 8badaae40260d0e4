-- Overview warnings for the whole star.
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
), kg AS (SELECT COUNT(*) AS appointments,
         SUM(CASE WHEN appointment_status = 'Completed' THEN 1 ELSE 0 END) AS completed,
         COALESCE(CAST(SUM(CASE WHEN appointment_status = 'Completed' THEN CAST(consultation_fee AS DECIMAL(24, 6)) END) AS DOUBLE), 0.0) AS revenue,
         SUM(CASE WHEN appointment_status = 'No-show' THEN 1 ELSE 0 END) AS no_shows,
         CAST(SUM(CASE WHEN appointment_status = 'Completed' THEN CAST(wait_time_minutes AS DECIMAL(24, 6)) END) AS DOUBLE) AS wait FROM star)
, kpi AS (SELECT CASE WHEN appointments = 0 THEN NULL ELSE no_shows / appointments END AS no_show_rate,
                 CASE WHEN completed = 0 THEN NULL ELSE wait / completed END AS avg_wait_time, revenue FROM kg), mg AS (SELECT strftime(appointment_date, '%Y-%m') AS month, COUNT(*) AS appointments,
         SUM(CASE WHEN appointment_status = 'Completed' THEN 1 ELSE 0 END) AS completed,
         COALESCE(CAST(SUM(CASE WHEN appointment_status = 'Completed' THEN CAST(consultation_fee AS DECIMAL(24, 6)) END) AS DOUBLE), 0.0) AS revenue,
         SUM(CASE WHEN appointment_status = 'No-show' THEN 1 ELSE 0 END) AS no_shows,
         CAST(SUM(CASE WHEN appointment_status = 'Completed' THEN CAST(wait_time_minutes AS DECIMAL(24, 6)) END) AS DOUBLE) AS wait FROM star GROUP BY 1), cg AS (SELECT city_name, COUNT(*) AS appointments,
         SUM(CASE WHEN appointment_status = 'Completed' THEN 1 ELSE 0 END) AS completed,
         COALESCE(CAST(SUM(CASE WHEN appointment_status = 'Completed' THEN CAST(consultation_fee AS DECIMAL(24, 6)) END) AS DOUBLE), 0.0) AS revenue,
         SUM(CASE WHEN appointment_status = 'No-show' THEN 1 ELSE 0 END) AS no_shows,
         CAST(SUM(CASE WHEN appointment_status = 'Completed' THEN CAST(wait_time_minutes AS DECIMAL(24, 6)) END) AS DOUBLE) AS wait FROM star GROUP BY 1)
, city AS (SELECT city_name, revenue, no_shows / appointments AS no_show_rate FROM cg)
, l2 AS (SELECT month, completed FROM mg ORDER BY month DESC LIMIT 2)
, drop_ AS (SELECT arg_max(month, month) AS month, CAST(arg_max(completed, month) AS BIGINT) AS latest,
                   arg_min(completed, month) AS before, COUNT(*) AS n FROM l2)
, wc AS (SELECT * FROM city ORDER BY no_show_rate DESC, city_name LIMIT 1), cand AS (
  SELECT 1 AS o, 'no_show_high' AS rule, 'all' AS subject, no_show_rate AS value, TRUE AS critical, COALESCE(no_show_rate >= 0.14, FALSE) AS fires, 'No-show rate is high across the slice' AS message FROM kpi
  UNION ALL
  SELECT 2, 'completed_drop', month, latest, FALSE, n = 2 AND latest < before, 'Completed visits fell in ' || month FROM drop_
  UNION ALL
  SELECT 3, 'city_no_show', city_name, no_show_rate, FALSE, no_show_rate >= 0.12, city_name || ' has the highest no-show rate' FROM wc
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY o) AS INTEGER) AS position, 'warning' AS kind, rule, subject,
       CAST(value AS DOUBLE) AS value, critical, message
FROM cand WHERE fires
