-- Shared definitions for the reference SQL (DuckDB dialect): which files are
-- loaded, the distinct kept lines, the facts (one row per positive band cell)
-- and the first-line dimensions. Each query file continues this WITH list.
WITH
first_line AS (
    SELECT source_file, min(period) AS first_period
    FROM waitlist_rows WHERE line_no = 1 GROUP BY source_file
),
manifest AS (
    SELECT f.file_name, f.received_at, f.header,
           coalesce(regexp_extract(f.file_name, '(?:^|-)(s[0-9]+)(?:-|\.|$)', 1), '') AS chunk,
           f.file_name LIKE '%-full-extract.csv' AS matches,
           l.first_period IS NOT NULL AS has_lines,
           CAST(strptime(replace(l.first_period, 'RTT-', ''), '%B-%Y') AS DATE) AS period_date
    FROM waitlist_files f LEFT JOIN first_line l ON l.source_file = f.file_name
),
decided AS (
    SELECT m.*, (m.matches AND m.has_lines AND NOT EXISTS (
        SELECT 1 FROM manifest e
        WHERE e.matches AND e.has_lines AND e.chunk = m.chunk
          AND e.period_date = m.period_date AND e.file_name < m.file_name)) AS loaded
    FROM manifest m
),
kept AS (
    SELECT * FROM waitlist_rows
    WHERE source_file IN (SELECT file_name FROM decided WHERE loaded)
),
distinct_lines AS (
    SELECT * EXCLUDE (line_no), min(line_no) AS line_no FROM kept GROUP BY ALL
),
band_cols AS (
    SELECT column_name AS source_column,
           CAST(regexp_extract(column_name, '^gt_([0-9]+)', 1) AS INTEGER) AS band_lower,
           TRY_CAST(NULLIF(regexp_extract(column_name, '^gt_[0-9]+_to_([0-9]+)_weeks', 1), '') AS INTEGER) AS band_upper
    FROM (DESCRIBE waitlist_rows) WHERE regexp_matches(column_name, '^gt_[0-9]')
),
bands AS (
    SELECT *, CAST(row_number() OVER (ORDER BY band_lower) AS INTEGER) AS band_id,
           band_lower >= 18 AS breach_flag
    FROM band_cols
),
cells AS (
    SELECT CAST(strptime(replace(u.period, 'RTT-', ''), '%B-%Y') AS DATE) AS period_date,
           u.source_file,
           u.provider_org_code AS provider_code,
           u.commissioner_org_code AS commissioner_code,
           u.treatment_function_code,
           u.rtt_part_type,
           b.band_id, b.band_lower, b.band_upper, b.breach_flag,
           CAST(u.patient_count AS BIGINT) AS patient_count
    FROM (UNPIVOT distinct_lines ON COLUMNS('^gt_[0-9]') INTO NAME source_column VALUE patient_count) u
    JOIN bands b USING (source_column)
    WHERE u.patient_count > 0
),
facts AS (
    SELECT * FROM cells
    WHERE treatment_function_code IS NOT NULL AND treatment_function_code <> 'C_999'
),
latest AS (SELECT max(period_date) AS period_date FROM facts),
dim_lines AS (
    SELECT * FROM kept WHERE treatment_function_code IS DISTINCT FROM 'C_999'
),
providers AS (
    SELECT provider_org_code AS provider_code, provider_org_name AS provider_name,
           provider_parent_org_code AS provider_parent_code, provider_parent_name
    FROM dim_lines
    QUALIFY row_number() OVER (PARTITION BY provider_org_code ORDER BY source_file, line_no) = 1
),
commissioners AS (
    SELECT commissioner_org_code AS commissioner_code,
           coalesce(commissioner_org_name, 'UNKNOWN OR UNSPECIFIED COMMISSIONER') AS commissioner_name,
           commissioner_parent_org_code AS commissioner_parent_code, commissioner_parent_name
    FROM dim_lines WHERE commissioner_org_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY commissioner_org_code ORDER BY source_file, line_no) = 1
),
specialties AS (
    SELECT treatment_function_code, treatment_function_name
    FROM kept WHERE treatment_function_code IS NOT NULL AND treatment_function_code <> 'C_999'
    QUALIFY row_number() OVER (PARTITION BY treatment_function_code ORDER BY source_file, line_no) = 1
)
