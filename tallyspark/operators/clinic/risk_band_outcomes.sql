-- Stored no-show risk scores against what happened, per follow-up band.
WITH past AS (
  SELECT DISTINCT appointment_id, appointment_status, no_show_risk_score AS score
  FROM appointments WHERE appointment_status <> 'Scheduled'
)
SELECT CASE WHEN score < 0.18 THEN 'standard reminder' WHEN score < 0.30 THEN 'reminder and confirmation'
            ELSE 'high-touch outreach' END AS action,
       count(*) AS appointments, avg(score) AS mean_score,
       count(*) FILTER (appointment_status = 'No-show') / count(*) AS no_show_rate,
       count(*) FILTER (appointment_status = 'No-show') / count(*) - avg(score) AS gap
FROM past GROUP BY action
