, g AS (
    SELECT rtt_part_type, CAST(sum(patient_count) AS BIGINT) AS t,
           CAST(sum(CASE WHEN breach_flag THEN patient_count ELSE 0 END) AS BIGINT) AS b
    FROM facts WHERE period_date = (SELECT period_date FROM latest)
    GROUP BY 1
)
SELECT rtt_part_type, t AS total_patients, b AS breaching_patients,
       CAST((20000 * b + t) // (2 * t) AS DOUBLE) / 100 AS breach_rate_pct
FROM g
