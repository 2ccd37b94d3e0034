, s AS (
    SELECT CAST(sum(CASE WHEN breach_flag THEN patient_count ELSE 0 END) AS BIGINT) AS b,
           CAST(sum(patient_count) AS BIGINT) AS t
    FROM facts WHERE period_date = (SELECT period_date FROM latest)
)
SELECT b AS breaching_patients, t AS total_patients,
       CASE WHEN t > 0 THEN CAST((20000 * b + t) // (2 * t) AS DOUBLE) / 100 END AS breach_rate_pct
FROM s
