, placed AS (
    SELECT f.*, p.provider_parent_code AS board, i.region_code AS region
    FROM facts f JOIN providers p USING (provider_code) LEFT JOIN icb_map i ON i.icb_code = p.provider_parent_code
), members AS (
    SELECT 'national' AS area_level, NULL AS area_code, * FROM placed
    UNION ALL SELECT 'region', region, * FROM placed WHERE region IS NOT NULL
    UNION ALL SELECT 'care_board', board, * FROM placed WHERE board IS NOT NULL
    UNION ALL SELECT 'provider', provider_code, * FROM placed
), by_band AS (
    SELECT period_date, area_level, area_code, treatment_function_code, band_lower, sum(patient_count) AS n
    FROM members
    GROUP BY GROUPING SETS ((period_date, area_level, area_code, treatment_function_code, band_lower), (period_date, area_level, area_code, band_lower))
), running AS (
    SELECT *, sum(n) OVER (area ORDER BY band_lower) AS seen, sum(n) OVER area AS total
    FROM by_band WINDOW area AS (PARTITION BY period_date, area_level, area_code, treatment_function_code)
)
SELECT period_date, area_level, area_code, treatment_function_code,
       CAST(sum(n) AS BIGINT) AS total_patients,
       CAST(coalesce(sum(n) FILTER (WHERE band_lower >= 18), 0) AS BIGINT) AS breaching_patients,
       CAST(coalesce(sum(n) FILTER (WHERE band_lower >= 52), 0) AS BIGINT) AS patients_52plus_weeks,
       min(band_lower) FILTER (WHERE 100 * seen >= 50 * total) AS median_weeks,
       min(band_lower) FILTER (WHERE 100 * seen >= 92 * total) AS p92_weeks
FROM running GROUP BY ALL
