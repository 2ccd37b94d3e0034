, m AS (
    SELECT period_date, CAST(sum(patient_count) AS BIGINT) AS t,
           CAST(sum(CASE WHEN breach_flag THEN patient_count ELSE 0 END) AS BIGINT) AS b
    FROM facts GROUP BY period_date
)
SELECT period_date, CAST((20000 * b + t) // (2 * t) AS DOUBLE) / 100 AS breach_rate_pct FROM m
