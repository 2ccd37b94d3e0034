SELECT provider_code, period_date, prior_month_breach_rate_pct FROM featured
