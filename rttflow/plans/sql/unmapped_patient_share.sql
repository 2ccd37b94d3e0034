, p AS (
    SELECT f.provider_code, sum(f.patient_count) AS t, max(r.region_name) AS region_name
    FROM facts f LEFT JOIN provider_regions r USING (provider_code)
    WHERE f.period_date = (SELECT period_date FROM latest)
    GROUP BY 1
)
SELECT CAST(sum(t) AS BIGINT) AS total_patients,
       CAST(coalesce(sum(t) FILTER (WHERE region_name IS NOT NULL), 0) AS BIGINT) AS mapped_patients,
       CAST(sum(t) - coalesce(sum(t) FILTER (WHERE region_name IS NOT NULL), 0) AS BIGINT) AS unmapped_patients,
       CAST(count(*) FILTER (WHERE region_name IS NULL) AS BIGINT) AS unmapped_providers
FROM p
