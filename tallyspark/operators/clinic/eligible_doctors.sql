-- Doctors each booking may choose: same clinic and department, else the whole clinic.
WITH r AS (
  SELECT request_id, clinic_id, department_id FROM intake_requests
  WHERE form IN ('booking', 'existing_booking') AND clinic_id IS NOT NULL
), served AS (SELECT DISTINCT clinic_id, department_id FROM doctors)
SELECT r.request_id, d.doctor_id, d.doctor_name, d.consultation_fee, TRUE AS same_department
FROM r JOIN doctors d ON d.clinic_id = r.clinic_id AND d.department_id = r.department_id
UNION ALL
SELECT r.request_id, d.doctor_id, d.doctor_name, d.consultation_fee, FALSE
FROM r JOIN doctors d ON d.clinic_id = r.clinic_id
WHERE NOT EXISTS (SELECT 1 FROM served s WHERE s.clinic_id = r.clinic_id AND s.department_id IS NOT DISTINCT FROM r.department_id)
