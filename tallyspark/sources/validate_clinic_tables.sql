-- Declared-rule violations in appointments and the clinic dimensions.
WITH v AS (
  SELECT 'appointments' AS table_name, CAST(appointment_id AS VARCHAR) AS key, 'not_null:appointment_id' AS rule FROM appointments WHERE appointment_id IS NULL
  UNION ALL SELECT 'appointments', CAST(appointment_id AS VARCHAR), 'not_null:appointment_booked_at' FROM appointments WHERE appointment_booked_at IS NULL
  UNION ALL SELECT 'appointments', CAST(appointment_id AS VARCHAR), 'not_null:appointment_scheduled_at' FROM appointments WHERE appointment_scheduled_at IS NULL
  UNION ALL SELECT 'appointments', CAST(appointment_id AS VARCHAR), 'not_null:appointment_date' FROM appointments WHERE appointment_date IS NULL
  UNION ALL SELECT 'appointments', CAST(appointment_id AS VARCHAR), 'not_null:patient_id' FROM appointments WHERE patient_id IS NULL
  UNION ALL SELECT 'appointments', CAST(appointment_id AS VARCHAR), 'not_null:doctor_id' FROM appointments WHERE doctor_id IS NULL
  UNION ALL SELECT 'appointments', CAST(appointment_id AS VARCHAR), 'not_null:clinic_id' FROM appointments WHERE clinic_id IS NULL
  UNION ALL SELECT 'appointments', CAST(appointment_id AS VARCHAR), 'not_null:department_id' FROM appointments WHERE department_id IS NULL
  UNION ALL SELECT 'appointments', CAST(appointment_id AS VARCHAR), 'not_null:city_id' FROM appointments WHERE city_id IS NULL
  UNION ALL SELECT 'appointments', CAST(appointment_id AS VARCHAR), 'not_null:appointment_channel' FROM appointments WHERE appointment_channel IS NULL
  UNION ALL SELECT 'appointments', CAST(appointment_id AS VARCHAR), 'not_null:patient_type' FROM appointments WHERE patient_type IS NULL
  UNION ALL SELECT 'appointments', CAST(appointment_id AS VARCHAR), 'not_null:appointment_hour' FROM appointments WHERE appointment_hour IS NULL
  UNION ALL SELECT 'appointments', CAST(appointment_id AS VARCHAR), 'not_null:day_of_week' FROM appointments WHERE day_of_week IS NULL
  UNION ALL SELECT 'appointments', CAST(appointment_id AS VARCHAR), 'not_null:month_name' FROM appointments WHERE month_name IS NULL
  UNION ALL SELECT 'appointments', CAST(appointment_id AS VARCHAR), 'not_null:lead_days' FROM appointments WHERE lead_days IS NULL
  UNION ALL SELECT 'appointments', CAST(appointment_id AS VARCHAR), 'not_null:consultation_fee' FROM appointments WHERE consultation_fee IS NULL
  UNION ALL SELECT 'appointments', CAST(appointment_id AS VARCHAR), 'not_null:appointment_status' FROM appointments WHERE appointment_status IS NULL
  UNION ALL SELECT 'appointments', CAST(appointment_id AS VARCHAR), 'not_null:wait_time_minutes' FROM appointments WHERE wait_time_minutes IS NULL
  UNION ALL SELECT 'appointments', CAST(appointment_id AS VARCHAR), 'not_null:consultation_duration_minutes' FROM appointments WHERE consultation_duration_minutes IS NULL
  UNION ALL SELECT 'appointments', CAST(appointment_id AS VARCHAR), 'not_null:no_show_risk_score' FROM appointments WHERE no_show_risk_score IS NULL
  UNION ALL SELECT 'appointments', CAST(appointment_id AS VARCHAR), 'not_null:is_peak_slot' FROM appointments WHERE is_peak_slot IS NULL
  UNION ALL SELECT 'appointments', CAST(appointment_id AS VARCHAR), 'check:patient_type' FROM appointments WHERE patient_type NOT IN ('New', 'Returning')
  UNION ALL SELECT 'appointments', CAST(appointment_id AS VARCHAR), 'check:appointment_status' FROM appointments WHERE appointment_status NOT IN ('Scheduled', 'Completed', 'Cancelled', 'No-show')
  UNION ALL SELECT 'appointments', CAST(appointment_id AS VARCHAR), 'primary_key:appointment_id' FROM appointments GROUP BY appointment_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'appointments', CAST(appointment_id AS VARCHAR), 'foreign_key:patient_id' FROM appointments a
            WHERE a.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients d WHERE d.patient_id = a.patient_id)
  UNION ALL SELECT 'appointments', CAST(appointment_id AS VARCHAR), 'foreign_key:doctor_id' FROM appointments a
            WHERE a.doctor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM doctors d WHERE d.doctor_id = a.doctor_id)
  UNION ALL SELECT 'appointments', CAST(appointment_id AS VARCHAR), 'foreign_key:clinic_id' FROM appointments a
            WHERE a.clinic_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clinics d WHERE d.clinic_id = a.clinic_id)
  UNION ALL SELECT 'appointments', CAST(appointment_id AS VARCHAR), 'foreign_key:department_id' FROM appointments a
            WHERE a.department_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departments d WHERE d.department_id = a.department_id)
  UNION ALL SELECT 'appointments', CAST(appointment_id AS VARCHAR), 'foreign_key:city_id' FROM appointments a
            WHERE a.city_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cities d WHERE d.city_id = a.city_id)
  UNION ALL SELECT 'clinics', CAST(clinic_id AS VARCHAR), 'foreign_key:city_id' FROM clinics x
            WHERE x.city_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cities d WHERE d.city_id = x.city_id)
  UNION ALL SELECT 'doctors', CAST(doctor_id AS VARCHAR), 'foreign_key:clinic_id' FROM doctors x
            WHERE x.clinic_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clinics d WHERE d.clinic_id = x.clinic_id)
  UNION ALL SELECT 'doctors', CAST(doctor_id AS VARCHAR), 'foreign_key:department_id' FROM doctors x
            WHERE x.department_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departments d WHERE d.department_id = x.department_id)
  UNION ALL SELECT 'patients', CAST(patient_id AS VARCHAR), 'foreign_key:city_id' FROM patients x
            WHERE x.city_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cities d WHERE d.city_id = x.city_id)
)
SELECT DISTINCT table_name, key, rule FROM v
