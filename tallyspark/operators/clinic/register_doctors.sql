-- Doctor forms registered with seniority-derived experience and popularity (now = 2026-01-01).
WITH f AS (
  SELECT *, regexp_replace(doctor_name, '^[ \t]+|[ \t]+$', '', 'g') AS name FROM intake_requests WHERE form = 'doctor'
), a AS (
  SELECT *, CASE WHEN COALESCE(name, '') = '' THEN 'blank name'
                 WHEN consultation_fee IS NULL OR consultation_fee < 500 THEN 'low fee'
                 WHEN seniority_level IS NULL OR seniority_level NOT IN ('Junior', 'Mid-level', 'Senior') THEN 'unknown seniority'
            END AS reason
  FROM f
), n AS (
  SELECT request_id, (SELECT COALESCE(MAX(doctor_id), 0) FROM doctors) + ROW_NUMBER() OVER (ORDER BY request_id) AS did
  FROM a WHERE reason IS NULL
)
SELECT a.request_id, a.reason IS NULL AS accepted, a.reason, n.did AS doctor_id,
       CASE WHEN a.reason IS NULL THEN a.name END AS doctor_name,
       CASE WHEN a.reason IS NULL THEN a.clinic_id END AS clinic_id,
       CASE WHEN a.reason IS NULL THEN a.department_id END AS department_id,
       CASE WHEN a.reason IS NULL THEN a.seniority_level END AS seniority_level,
       CASE WHEN a.reason IS NULL THEN CAST(CASE a.seniority_level WHEN 'Junior' THEN 2 WHEN 'Mid-level' THEN 6 ELSE 12 END AS INTEGER) END AS years_experience,
       CASE WHEN a.reason IS NULL THEN CAST(CASE a.seniority_level WHEN 'Junior' THEN 68 WHEN 'Mid-level' THEN 79 ELSE 91 END AS DOUBLE) END AS popularity_score,
       CASE WHEN a.reason IS NULL THEN a.consultation_fee END AS consultation_fee,
       CASE WHEN a.reason IS NULL THEN DATE '2026-01-01' END AS join_date
FROM a LEFT JOIN n ON n.request_id = a.request_id
