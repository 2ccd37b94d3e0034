, g AS (
    SELECT r.region_name, CAST(sum(f.patient_count) AS BIGINT) AS t,
           CAST(sum(CASE WHEN f.breach_flag THEN f.patient_count ELSE 0 END) AS BIGINT) AS b
    FROM facts f JOIN provider_regions r USING (provider_code)
    WHERE f.period_date = (SELECT period_date FROM latest)
    GROUP BY 1
)
SELECT region_name, t AS total_patients, b AS breaching_patients,
       CAST((20000 * b + t) // (2 * t) AS DOUBLE) / 100 AS breach_rate_pct
FROM g
