, long_features AS (
    SELECT provider_code, period_date, split, feature, value
    FROM (UNPIVOT (SELECT provider_code, period_date, split, prior_month_breach_rate_pct,
                          avg_breach_rate_to_date, log_total_patients FROM split_rows)
          ON prior_month_breach_rate_pct, avg_breach_rate_to_date, log_total_patients
          INTO NAME feature VALUE value)
    UNION ALL
    SELECT r.provider_code, r.period_date, r.split, 'region_' || t.region_name,
           CAST(CASE WHEN r.region_name = t.region_name THEN 1.0 ELSE 0.0 END AS DOUBLE)
    FROM split_rows r CROSS JOIN train_regions t
), stats AS (
    SELECT feature, avg(value) AS m, stddev_pop(value) AS s FROM long_features WHERE split = 'train' GROUP BY feature
)
SELECT l.provider_code, l.period_date, l.split, l.feature,
       CASE WHEN s.s IS NULL OR s.s = 0 THEN 0.0 ELSE (l.value - s.m) / s.s END AS value
FROM long_features l JOIN stats s USING (feature)
