SELECT 'orphaned provider_code' AS issue,
       CAST(count(*) FILTER (WHERE provider_code NOT IN (SELECT provider_code FROM providers)) AS BIGINT) AS row_count
FROM facts
UNION ALL
SELECT 'orphaned treatment_function_code',
       CAST(count(*) FILTER (WHERE treatment_function_code NOT IN (SELECT treatment_function_code FROM specialties)) AS BIGINT)
FROM facts
UNION ALL
SELECT 'orphaned band_id', CAST(count(*) FILTER (WHERE band_id NOT IN (SELECT band_id FROM bands)) AS BIGINT)
FROM facts
