, latest_bands AS (
    SELECT provider_code, treatment_function_code, band_lower, sum(patient_count) AS n
    FROM facts WHERE period_date = (SELECT period_date FROM latest) GROUP BY ALL
), running AS (
    SELECT *, sum(n) OVER (PARTITION BY provider_code, treatment_function_code ORDER BY band_lower) AS upto,
           sum(n) OVER (PARTITION BY provider_code, treatment_function_code) AS total
    FROM latest_bands
)
SELECT provider_code, treatment_function_code, CAST(max(total) AS BIGINT) AS total_patients,
       min(band_lower) FILTER (WHERE 100 * upto >= 50 * total) AS median_weeks,
       min(band_lower) FILTER (WHERE 100 * upto >= 92 * total) AS p92_weeks
FROM running GROUP BY provider_code, treatment_function_code
