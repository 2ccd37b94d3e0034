SELECT period_date, provider_code, commissioner_code, treatment_function_code, rtt_part_type,
       band_id, CAST(patient_count AS INTEGER) AS patient_count
FROM facts WHERE period_date = (SELECT period_date FROM latest)
