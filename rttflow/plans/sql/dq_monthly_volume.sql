SELECT period_date, CAST(count(*) AS BIGINT) AS fact_rows,
       CAST(count(DISTINCT provider_code) AS BIGINT) AS distinct_providers,
       CAST(sum(patient_count) AS BIGINT) AS total_patients
FROM facts GROUP BY period_date
