, s AS (
    SELECT treatment_function_code, CAST(sum(patient_count) AS BIGINT) AS t,
           CAST(sum(CASE WHEN breach_flag THEN patient_count ELSE 0 END) AS BIGINT) AS b
    FROM facts WHERE period_date = (SELECT period_date FROM latest)
    GROUP BY treatment_function_code
)
SELECT s.treatment_function_code, sp.treatment_function_name, s.t AS total_patients, s.b AS breaching_patients,
       CAST((20000 * s.b + s.t) // (2 * s.t) AS DOUBLE) / 100 AS breach_rate_pct,
       CAST(rank() OVER (ORDER BY 100.0 * s.b / s.t DESC) AS INTEGER) AS breach_rank
FROM s LEFT JOIN specialties sp USING (treatment_function_code)
