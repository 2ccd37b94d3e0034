SELECT provider_code, period_date, is_high_risk FROM featured
