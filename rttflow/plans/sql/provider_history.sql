, monthly AS (
    SELECT provider_org_code AS provider_code,
           CAST(strptime(replace(period, 'RTT-', ''), '%B-%Y') AS DATE) AS month,
           provider_org_name AS provider_name, provider_parent_org_code AS provider_parent_code, provider_parent_name
    FROM dim_lines
    QUALIFY row_number() OVER (PARTITION BY provider_org_code, period ORDER BY source_file, line_no) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY provider_code ORDER BY month) AS n FROM monthly
), starts AS (
    SELECT m.* FROM numbered m LEFT JOIN numbered b ON b.provider_code = m.provider_code AND b.n = m.n - 1
    WHERE b.n IS NULL OR b.provider_name IS DISTINCT FROM m.provider_name
       OR b.provider_parent_code IS DISTINCT FROM m.provider_parent_code
       OR b.provider_parent_name IS DISTINCT FROM m.provider_parent_name
)
SELECT provider_code, month AS valid_from,
       CAST((SELECT min(l.month) FROM starts l WHERE l.provider_code = s.provider_code AND l.month > s.month) - INTERVAL 1 MONTH AS DATE) AS valid_to,
       provider_name, provider_parent_code, provider_parent_name
FROM starts s
