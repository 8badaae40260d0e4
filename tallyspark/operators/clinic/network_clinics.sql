-- Every clinic of the tracked cities with band, heat weight and a spread map spot.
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
), v_clinic_id AS (
  SELECT clinic_id, COUNT(*) AS appointments,
         COALESCE(CAST(SUM(CASE WHEN appointment_status = 'Completed' THEN CAST(consultation_fee AS DECIMAL(24, 6)) END) AS DOUBLE), 0.0) AS revenue,
         SUM(CASE WHEN appointment_status = 'Completed' THEN 1 ELSE 0 END) AS completed,
         SUM(CASE WHEN appointment_status = 'No-show' THEN 1 ELSE 0 END) AS no_shows
  FROM visits GROUP BY clinic_id
)
, r AS (
  SELECT k.clinic_id, k.clinic_name, c.city_name, COALESCE(v.appointments, 0) AS appointments,
         COALESCE(v.revenue, 0.0) AS revenue,
         COALESCE(v.no_shows / v.appointments, 0.0) * 100.0 AS no_show_pct,
         CAST(co.lat AS DOUBLE) AS clat, CAST(co.lon AS DOUBLE) AS clon
  FROM clinics k JOIN cities c ON c.city_id = k.city_id JOIN coords co ON co.city_name = c.city_name
  LEFT JOIN v_clinic_id v ON v.clinic_id = k.clinic_id
), n AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY revenue DESC, clinic_name, clinic_id) - 1 AS i, COUNT(*) OVER () AS cnt FROM r
)
SELECT clinic_id, clinic_name, city_name, appointments, revenue, no_show_pct,
       CASE WHEN revenue < 50000 THEN 'red' WHEN revenue < 100000 THEN 'orange' ELSE 'green' END AS band,
       CAST(greatest(appointments, 1) AS BIGINT) AS heat_weight,
       clat + (0.12 + 0.03 * (i % 4)) * sin(2 * pi() * i / cnt) AS lat,
       clon + (0.12 + 0.03 * (i % 4)) * cos(2 * pi() * i / cnt) AS lon
FROM n
