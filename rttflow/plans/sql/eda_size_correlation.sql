, p AS (
    SELECT CAST(sum(patient_count) AS DOUBLE) AS x,
           100.0 * sum(CASE WHEN breach_flag THEN patient_count ELSE 0 END) / sum(patient_count) AS y
    FROM facts WHERE period_date = (SELECT period_date FROM latest)
    GROUP BY provider_code HAVING sum(patient_count) >= 100
)
SELECT CAST(count(*) AS BIGINT) AS providers,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation
FROM p
