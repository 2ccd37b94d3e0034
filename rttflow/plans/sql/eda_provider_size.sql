SELECT provider_code, CAST(sum(patient_count) AS BIGINT) AS total_patients,
       100.0 * sum(CASE WHEN breach_flag THEN patient_count ELSE 0 END) / sum(patient_count) AS breach_rate_pct
FROM facts WHERE period_date = (SELECT period_date FROM latest)
GROUP BY provider_code HAVING sum(patient_count) >= 100
