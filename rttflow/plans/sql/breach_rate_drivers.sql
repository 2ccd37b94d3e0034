, nation AS (
    SELECT period_date, sum(patient_count) AS n, 100.0 * coalesce(sum(patient_count) FILTER (WHERE breach_flag), 0) / sum(patient_count) AS rate
    FROM facts GROUP BY period_date
), steps AS (
    SELECT b.period_date, b.n, b.rate, a.period_date AS before, a.n AS n_before, a.rate AS rate_before
    FROM nation b JOIN nation a ON a.period_date = (SELECT max(period_date) FROM nation e WHERE e.period_date < b.period_date)
), members AS (
    SELECT 'specialty' AS dimension, treatment_function_code AS code, * FROM facts
    UNION ALL SELECT 'provider', provider_code, * FROM facts
), sums AS (
    SELECT dimension, code, period_date, sum(patient_count) AS n, coalesce(sum(patient_count) FILTER (WHERE breach_flag), 0) AS late
    FROM members GROUP BY ALL
), compared AS (
    SELECT s.*, k.dimension, k.code,
           coalesce(y.n / s.n, 0) AS share1, coalesce(x.n / s.n_before, 0) AS share0,
           100.0 * coalesce(y.late / y.n, x.late / x.n) AS rate1, 100.0 * coalesce(x.late / x.n, y.late / y.n) AS rate0
    FROM steps s CROSS JOIN (SELECT DISTINCT dimension, code FROM sums) k
    LEFT JOIN sums y ON y.dimension = k.dimension AND y.code = k.code AND y.period_date = s.period_date
    LEFT JOIN sums x ON x.dimension = k.dimension AND x.code = k.code AND x.period_date = s.before
    WHERE x.n IS NOT NULL OR y.n IS NOT NULL
)
SELECT period_date, dimension, code,
       (share1 - share0) * ((rate1 + rate0) / 2 - (rate + rate_before) / 2) AS mix_effect,
       (share1 + share0) / 2 * (rate1 - rate0) AS rate_effect
FROM compared
