-- Names in one city that differ by one character added, left out or replaced, or by two neighbours swapped.
WITH people AS (
  SELECT patient_id, city_id, lower(trim(patient_name, ' ' || chr(9))) AS name FROM patients
), visits AS (
  SELECT patient_id, count(DISTINCT appointment_id) AS visits FROM appointments GROUP BY patient_id
), names AS (
  SELECT city_id, name, count(*) AS patients, CAST(coalesce(sum(visits), 0) AS BIGINT) AS appointments
  FROM people LEFT JOIN visits USING (patient_id) WHERE name <> '' GROUP BY ALL
), near AS (
  SELECT a.city_id, a.name AS a, b.name AS b, a.patients AS pa, b.patients AS pb, a.appointments AS va, b.appointments AS vb
  FROM names a JOIN names b ON b.city_id = a.city_id AND b.name > a.name
  WHERE abs(length(a.name) - length(b.name)) <= 1 AND levenshtein(a.name, b.name) <= 8
)
SELECT city_id, a AS name_a, b AS name_b, pa AS patients_a, pb AS patients_b, va AS appointments_a, vb AS appointments_b
FROM near
WHERE len(list_filter(range(1, length(a) + 2), lambda i:
  substr(a, 1, i - 1) = substr(b, 1, i - 1) AND (
    substr(a, i + 1) = substr(b, i + 1) OR substr(a, i + 1) = substr(b, i) OR substr(a, i) = substr(b, i + 1)
    OR (substr(a, i, 1) = substr(b, i + 1, 1) AND substr(a, i + 1, 1) = substr(b, i, 1) AND substr(a, i + 2) = substr(b, i + 2))
  ))) > 0
