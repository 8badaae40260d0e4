-- Hours 9 to 18 of seven days that no appointment takes, for every doctor.
WITH slots AS (
  SELECT d.doctor_id, CAST(DATE '2025-12-01' + CAST(n AS INTEGER) AS DATE) AS appointment_date, CAST(h AS INTEGER) AS appointment_hour,
         d.doctor_name, d.clinic_id, d.department_id
  FROM doctors d, range(0, 7) AS days(n), range(9, 19) AS hours(h)
)
SELECT s.* FROM slots s
WHERE NOT EXISTS (
  SELECT 1 FROM appointments a
  WHERE a.doctor_id = s.doctor_id AND a.appointment_date = CAST(s.appointment_date AS VARCHAR)
    AND a.appointment_hour = s.appointment_hour AND a.appointment_status <> 'Cancelled'
)
