,
panel AS (
    SELECT f.provider_code, f.period_date, p.provider_name, r.region_name,
           CAST(sum(f.patient_count) AS BIGINT) AS total_patients,
           100.0 * sum(CASE WHEN f.breach_flag THEN f.patient_count ELSE 0 END) / sum(f.patient_count) AS breach_rate_pct
    FROM facts f
    JOIN providers p USING (provider_code)
    JOIN provider_regions r USING (provider_code)
    GROUP BY 1, 2, 3, 4
    HAVING sum(f.patient_count) >= 100
),
featured AS (
    SELECT *,
           lag(breach_rate_pct) OVER w AS prior_month_breach_rate_pct,
           avg(breach_rate_pct) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS avg_breach_rate_to_date,
           ln(total_patients) AS log_total_patients,
           CAST(breach_rate_pct > avg(breach_rate_pct) OVER (PARTITION BY period_date) AS INTEGER) AS is_high_risk
    FROM panel
    WINDOW w AS (PARTITION BY provider_code ORDER BY period_date)
),
model_rows AS (
    SELECT provider_code, period_date, region_name, prior_month_breach_rate_pct, avg_breach_rate_to_date,
           log_total_patients, is_high_risk
    FROM featured WHERE prior_month_breach_rate_pct IS NOT NULL
),
split_rows AS (
    SELECT *, CASE WHEN period_date = (SELECT max(period_date) FROM model_rows) THEN 'test' ELSE 'train' END AS split
    FROM model_rows
),
train_regions AS (SELECT DISTINCT region_name FROM split_rows WHERE split = 'train')
