, service_months AS (
    SELECT provider_code, treatment_function_code, rtt_part_type, period_date, sum(patient_count) AS n,
           coalesce(sum(patient_count) FILTER (WHERE breach_flag), 0) AS late
    FROM facts GROUP BY ALL
), services AS (
    SELECT provider_code, treatment_function_code, rtt_part_type, min(period_date) AS first_month, max(period_date) AS last_month
    FROM service_months GROUP BY ALL
), absent AS (
    SELECT s.*, m.period_date
    FROM services s JOIN (SELECT DISTINCT period_date FROM facts) m ON m.period_date > s.first_month
    ANTI JOIN service_months r USING (provider_code, treatment_function_code, rtt_part_type, period_date)
)
SELECT provider_code, treatment_function_code, rtt_part_type, a.period_date, r.period_date AS last_reported_month,
       CAST(r.n AS BIGINT) AS last_total_patients, CAST(r.late AS BIGINT) AS last_breaching_patients,
       a.last_month > a.period_date AS resumed
FROM absent a JOIN service_months r USING (provider_code, treatment_function_code, rtt_part_type)
WHERE r.period_date < a.period_date
QUALIFY row_number() OVER (PARTITION BY provider_code, treatment_function_code, rtt_part_type, a.period_date ORDER BY r.period_date DESC) = 1
