, repeated AS (
    SELECT 1 FROM facts WHERE commissioner_code IS NOT NULL
    GROUP BY period_date, provider_code, commissioner_code, treatment_function_code, rtt_part_type, band_id HAVING count(*) > 1
), rates AS (
    SELECT floor((20000 * sum(CASE WHEN breach_flag THEN patient_count ELSE 0 END) + sum(patient_count)) / (2 * sum(patient_count))) / 100 AS rate
    FROM facts GROUP BY period_date
), checks AS (
    SELECT 'month_gap' AS check_name,
           coalesce(date_diff('month', min(period_date), max(period_date)) + 1 - count(DISTINCT period_date), 0) AS found, TRUE AS blocking
    FROM facts
    UNION ALL
    SELECT 'orphaned_key', count(*), TRUE FROM facts
    WHERE provider_code NOT IN (SELECT provider_code FROM providers)
       OR treatment_function_code NOT IN (SELECT treatment_function_code FROM specialties)
       OR band_id NOT IN (SELECT band_id FROM bands)
       OR commissioner_code NOT IN (SELECT commissioner_code FROM commissioners)
    UNION ALL SELECT 'duplicate_fact', count(*), TRUE FROM repeated
    UNION ALL SELECT 'implausible_rate', count(*), TRUE FROM rates WHERE rate NOT BETWEEN 10 AND 60
    UNION ALL SELECT 'unmapped_provider', count(*), FALSE FROM providers WHERE provider_parent_code NOT IN (SELECT icb_code FROM icb_map)
)
SELECT check_name, CAST(found AS BIGINT) AS found, blocking, (SELECT coalesce(sum(found), 0) = 0 FROM checks WHERE blocking) AS published
FROM checks
