-- Consecutive patient ids for accepted patient forms in arrival order.
SELECT request_id,
       (SELECT COALESCE(MAX(patient_id), 0) FROM patients) + ROW_NUMBER() OVER (ORDER BY request_id) AS new_id
FROM intake_requests
WHERE form = 'patient' AND patient_name IS NOT NULL
  AND regexp_replace(patient_name, '^[ \t]+|[ \t]+$', '', 'g') <> ''
