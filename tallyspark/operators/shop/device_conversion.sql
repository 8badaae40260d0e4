-- Per device: sessions, mean duration, conversions and rate, for busy devices with long sessions.
WITH g AS (
  SELECT device, COUNT(*) AS total_sessions, SUM(duration_mins) AS dur,
         SUM(CASE WHEN converted THEN 1 ELSE 0 END) AS conversions
  FROM user_sessions GROUP BY device
)
SELECT device, total_sessions,
       CAST(CAST(sign(dur) * ((2 * abs(CAST(dur * 100 AS HUGEINT)) + total_sessions) // (2 * total_sessions)) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(10, 2)) AS avg_duration,
       CAST(conversions AS BIGINT) AS conversions,
       CAST(CAST((2 * CAST(conversions AS HUGEINT) * 1000 + total_sessions) // (2 * total_sessions) AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(10, 1)) AS conversion_rate_pct
FROM g
WHERE total_sessions >= 5 AND dur > 15 * total_sessions
ORDER BY conversion_rate_pct DESC, device
