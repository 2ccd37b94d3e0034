SELECT provider_code, period_date, avg_breach_rate_to_date FROM featured
