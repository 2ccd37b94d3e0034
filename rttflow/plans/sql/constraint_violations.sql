SELECT 'fact_null_specialty' AS rule, CAST(count(*) AS BIGINT) AS violations
FROM cells WHERE treatment_function_code IS NULL
UNION ALL
SELECT 'fact_duplicate_grain', CAST(coalesce(sum(n - 1), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM facts WHERE commissioner_code IS NOT NULL
      GROUP BY period_date, provider_code, commissioner_code, treatment_function_code, rtt_part_type, band_id)
UNION ALL
SELECT 'provider_name_too_long', CAST(count(*) FILTER (WHERE length(provider_name) > 150) AS BIGINT) FROM providers
UNION ALL
SELECT 'commissioner_name_too_long', CAST(count(*) FILTER (WHERE length(commissioner_name) > 150) AS BIGINT) FROM commissioners
UNION ALL
SELECT 'code_too_long', CAST(
    (SELECT count(*) FROM providers WHERE length(provider_code) > 10)
  + (SELECT count(*) FROM commissioners WHERE length(commissioner_code) > 10)
  + (SELECT count(*) FROM specialties WHERE length(treatment_function_code) > 10) AS BIGINT)
