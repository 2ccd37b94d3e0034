SELECT provider_code, period_date, log_total_patients FROM featured
