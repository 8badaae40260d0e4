-- Id, name and parent id of every city, clinic, department and doctor.
SELECT 'city' AS dimension, city_id AS id, city_name AS name, CAST(NULL AS BIGINT) AS parent_id FROM cities
UNION ALL SELECT 'clinic', clinic_id, clinic_name, city_id FROM clinics
UNION ALL SELECT 'department', department_id, department_name, NULL FROM departments
UNION ALL SELECT 'doctor', doctor_id, doctor_name, clinic_id FROM doctors
