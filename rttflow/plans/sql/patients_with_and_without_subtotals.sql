SELECT CAST(sum(patient_count) AS BIGINT) AS patients_with_subtotals,
       CAST(sum(patient_count) FILTER (WHERE treatment_function_code <> 'C_999') AS BIGINT) AS patients_without_subtotals
FROM cells
WHERE treatment_function_code IS NOT NULL AND period_date = (SELECT period_date FROM latest)
