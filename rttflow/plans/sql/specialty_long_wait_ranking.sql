, s AS (
    SELECT treatment_function_code, CAST(sum(patient_count) AS BIGINT) AS t,
           CAST(sum(CASE WHEN band_lower >= 52 THEN patient_count ELSE 0 END) AS BIGINT) AS l
    FROM facts WHERE period_date = (SELECT period_date FROM latest)
    GROUP BY treatment_function_code
)
SELECT s.treatment_function_code, sp.treatment_function_name, s.t AS total_patients, s.l AS patients_52plus_weeks,
       CAST((20000 * s.l + s.t) // (2 * s.t) AS DOUBLE) / 100 AS pct_waiting_52plus_weeks,
       CAST(rank() OVER (ORDER BY 100.0 * s.l / s.t DESC) AS INTEGER) AS long_wait_rank
FROM s LEFT JOIN specialties sp USING (treatment_function_code)
