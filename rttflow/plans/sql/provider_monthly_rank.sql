, p AS (
    SELECT period_date, provider_code, CAST(sum(patient_count) AS BIGINT) AS t,
           CAST(sum(CASE WHEN breach_flag THEN patient_count ELSE 0 END) AS BIGINT) AS b
    FROM facts GROUP BY 1, 2 HAVING sum(patient_count) >= 100
)
SELECT period_date, provider_code, t AS total_patients,
       CAST((20000 * b + t) // (2 * t) AS DOUBLE) / 100 AS breach_rate_pct,
       CAST(rank() OVER (PARTITION BY period_date ORDER BY 100.0 * b / t DESC) AS INTEGER) AS breach_rank
FROM p
