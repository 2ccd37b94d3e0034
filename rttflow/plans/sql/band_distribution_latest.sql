SELECT band_lower, band_upper, CAST(sum(patient_count) AS BIGINT) AS patients, band_lower >= 18 AS breach_flag
FROM facts WHERE period_date = (SELECT period_date FROM latest)
GROUP BY band_lower, band_upper
