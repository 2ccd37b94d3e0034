SELECT sp.treatment_function_name,
       100.0 * sum(CASE WHEN f.breach_flag THEN f.patient_count ELSE 0 END) / sum(f.patient_count) AS breach_rate_pct,
       CAST(sum(f.patient_count) AS BIGINT) AS total_patients
FROM facts f JOIN specialties sp USING (treatment_function_code)
WHERE f.period_date = (SELECT period_date FROM latest)
GROUP BY 1
