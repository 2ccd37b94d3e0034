, p AS (
    SELECT provider_code, CAST(sum(patient_count) AS BIGINT) AS t,
           CAST(sum(CASE WHEN breach_flag THEN patient_count ELSE 0 END) AS BIGINT) AS b
    FROM facts WHERE period_date = (SELECT period_date FROM latest)
    GROUP BY provider_code HAVING sum(patient_count) >= 100
), r AS (
    SELECT *, CAST(rank() OVER (ORDER BY 100.0 * b / t DESC) AS INTEGER) AS breach_rank FROM p
)
SELECT r.provider_code, pr.provider_name, r.t AS total_patients, r.b AS breaching_patients,
       CAST((20000 * r.b + r.t) // (2 * r.t) AS DOUBLE) / 100 AS breach_rate_pct, r.breach_rank
FROM r LEFT JOIN providers pr USING (provider_code)
ORDER BY r.breach_rank, r.provider_code LIMIT 20
