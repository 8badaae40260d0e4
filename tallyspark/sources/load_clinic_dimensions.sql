-- Typed patients with a leniently parsed birth date.
SELECT patient_id, patient_name, gender,
       CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_of_birth AS DATE) END AS date_of_birth,
       date_of_birth AS birth_text, city_id, patient_segment, email, phone, registered_on, chronic_flag
FROM patients
