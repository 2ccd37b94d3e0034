, g AS (
    SELECT treatment_function_code, period_date, CAST(sum(patient_count) AS BIGINT) AS t,
           CAST(sum(CASE WHEN breach_flag THEN patient_count ELSE 0 END) AS BIGINT) AS b
    FROM facts GROUP BY 1, 2
)
SELECT treatment_function_code, period_date, t AS total_patients, b AS breaching_patients,
       CAST((20000 * b + t) // (2 * t) AS DOUBLE) / 100 AS breach_rate_pct
FROM g
