-- Names that several patients of a city share, with the appointments outside the record that bookings choose.
WITH visits AS (
  SELECT patient_id, count(DISTINCT appointment_id) AS visits FROM appointments GROUP BY patient_id
), people AS (
  SELECT lower(trim(patient_name, ' ' || chr(9))) AS match_name, city_id, patient_id, coalesce(visits, 0) AS visits
  FROM patients LEFT JOIN visits USING (patient_id)
)
SELECT match_name, city_id, count(*) AS patients, max(patient_id) AS keep_patient_id, CAST(sum(visits) AS BIGINT) AS appointments,
       CAST(sum(visits) - arg_max(visits, patient_id) AS BIGINT) AS appointments_elsewhere
FROM people WHERE match_name <> ''
GROUP BY match_name, city_id HAVING count(*) > 1
