SELECT period_date,
       100.0 * sum(CASE WHEN breach_flag THEN patient_count ELSE 0 END) / sum(patient_count) AS breach_rate_pct
FROM facts GROUP BY period_date
