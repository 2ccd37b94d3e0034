, mix AS (
    SELECT provider_code, treatment_function_code, sum(patient_count) AS n,
           sum(CASE WHEN breach_flag THEN patient_count ELSE 0 END) AS b
    FROM facts WHERE period_date = (SELECT period_date FROM latest) GROUP BY ALL
), national AS (
    SELECT treatment_function_code, sum(b) / sum(n) AS rate FROM mix GROUP BY ALL
), rates AS (
    SELECT provider_code, CAST(sum(n) AS BIGINT) AS total_patients, 100.0 * sum(b) / sum(n) AS observed,
           100.0 * sum(n * rate) / sum(n) AS expected
    FROM mix JOIN national USING (treatment_function_code) GROUP BY provider_code HAVING sum(n) >= 100
)
SELECT provider_code, total_patients, observed, expected, observed / nullif(expected, 0) FROM rates
