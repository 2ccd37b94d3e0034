SELECT s.split, CAST(count(r.provider_code) AS BIGINT) AS rows,
       CAST(count(DISTINCT r.provider_code) AS BIGINT) AS providers,
       min(r.period_date) AS earliest_month, max(r.period_date) AS latest_month
FROM (VALUES ('train'), ('test')) s(split) LEFT JOIN split_rows r USING (split)
GROUP BY s.split
