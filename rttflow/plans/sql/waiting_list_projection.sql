, waiting AS (
    SELECT period_date, provider_code, treatment_function_code, least(band_lower + 4, 104) AS target,
           band_lower, patient_count AS n
    FROM facts
), months AS (SELECT DISTINCT period_date FROM facts),
before AS (
    SELECT treatment_function_code, target, sum(n) AS n FROM waiting
    WHERE period_date + INTERVAL 1 MONTH IN (SELECT period_date FROM months) GROUP BY ALL
), after AS (
    SELECT treatment_function_code, band_lower AS target, sum(n) AS n FROM waiting
    WHERE period_date - INTERVAL 1 MONTH IN (SELECT period_date FROM months) GROUP BY ALL
), projected AS (
    SELECT w.provider_code, w.target AS week, w.n * CASE WHEN b.n IS NULL THEN 1 ELSE least(1, coalesce(a.n, 0) / b.n) END AS n
    FROM waiting w JOIN latest USING (period_date)
    LEFT JOIN before b ON b.treatment_function_code = w.treatment_function_code AND b.target = w.target
    LEFT JOIN after a ON a.treatment_function_code = w.treatment_function_code AND a.target = w.target
    UNION ALL
    SELECT provider_code, band_lower, n FROM waiting JOIN latest USING (period_date) WHERE band_lower < 4
)
SELECT provider_code, CAST((SELECT period_date FROM latest) + INTERVAL 1 MONTH AS DATE) AS forecast_month,
       CAST(sum(n) AS DOUBLE) AS projected_patients,
       CAST(coalesce(sum(n) FILTER (WHERE week >= 18), 0) AS DOUBLE) AS projected_breaching_patients,
       CAST(coalesce(sum(n) FILTER (WHERE week >= 52), 0) AS DOUBLE) AS projected_52plus_patients
FROM projected GROUP BY provider_code
