-- Patient forms registered as new patients (now = 2026-01-01).
WITH f AS (
  SELECT request_id, city_id, is_returning, regexp_replace(patient_name, '^[ \t]+|[ \t]+$', '', 'g') AS name
  FROM intake_requests WHERE form = 'patient'
), a AS (
  SELECT *, COALESCE(name, '') <> '' AS ok FROM f
), n AS (
  SELECT request_id, (SELECT COALESCE(MAX(patient_id), 0) FROM patients) + ROW_NUMBER() OVER (ORDER BY request_id) AS pid
  FROM a WHERE ok
)
SELECT a.request_id, a.ok AS accepted, CASE WHEN a.ok THEN NULL ELSE 'blank name' END AS reason,
       n.pid AS patient_id, CASE WHEN a.ok THEN a.name END AS patient_name,
       replace(lower(a.name), ' ', '.') || '.' || CAST(n.pid AS VARCHAR) || '@patients.example' AS email,
       substring('03' || lpad(CAST(n.pid AS VARCHAR), 9, '0'), 1, 11) AS phone,
       CASE WHEN a.ok THEN CASE WHEN COALESCE(a.is_returning, FALSE) THEN 'Returning Care' ELSE 'Urban Families' END END AS patient_segment,
       CASE WHEN a.ok THEN a.city_id END AS city_id,
       CASE WHEN a.ok THEN DATE '2026-01-01' END AS registered_on
FROM a LEFT JOIN n ON n.request_id = a.request_id
