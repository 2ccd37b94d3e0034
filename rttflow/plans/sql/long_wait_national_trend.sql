, g AS (
    SELECT period_date, CAST(sum(patient_count) AS BIGINT) AS t,
           CAST(sum(CASE WHEN band_lower >= 52 THEN patient_count ELSE 0 END) AS BIGINT) AS l
    FROM facts GROUP BY 1
)
SELECT period_date, t AS total_patients, l AS patients_52plus_weeks,
       CAST((20000 * l + t) // (2 * t) AS DOUBLE) / 100 AS pct_waiting_52plus_weeks
FROM g
