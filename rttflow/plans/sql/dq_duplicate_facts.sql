SELECT period_date, provider_code, commissioner_code, treatment_function_code, rtt_part_type, band_id,
       CAST(count(*) AS BIGINT) AS duplicate_count
FROM facts
GROUP BY period_date, provider_code, commissioner_code, treatment_function_code, rtt_part_type, band_id
HAVING count(*) > 1
