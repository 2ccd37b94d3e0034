, p AS (
    SELECT provider_code, CAST(sum(patient_count) AS BIGINT) AS t,
           CAST(sum(CASE WHEN band_lower >= 52 THEN patient_count ELSE 0 END) AS BIGINT) AS l
    FROM facts WHERE period_date = (SELECT period_date FROM latest)
    GROUP BY provider_code HAVING sum(patient_count) >= 100
), r AS (
    SELECT *, CAST(rank() OVER (ORDER BY 100.0 * l / t DESC) AS INTEGER) AS long_wait_rank FROM p
)
SELECT r.provider_code, pr.provider_name, r.t AS total_patients, r.l AS patients_52plus_weeks,
       CAST((20000 * r.l + r.t) // (2 * r.t) AS DOUBLE) / 100 AS pct_waiting_52plus_weeks, r.long_wait_rank
FROM r LEFT JOIN providers pr USING (provider_code)
ORDER BY r.long_wait_rank, r.provider_code LIMIT 20
