, fm AS (
    SELECT p.provider_code, d.source_file FROM providers p
    JOIN (SELECT provider_org_code, source_file FROM dim_lines
          QUALIFY row_number() OVER (PARTITION BY provider_org_code ORDER BY source_file, line_no) = 1) d
      ON d.provider_org_code = p.provider_code
), fc AS (
    SELECT commissioner_org_code, source_file FROM dim_lines WHERE commissioner_org_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY commissioner_org_code ORDER BY source_file, line_no) = 1
), rd AS (
    SELECT source_file, count(*) AS n, count(*) FILTER (WHERE treatment_function_code = 'C_999') AS s
    FROM waitlist_rows GROUP BY 1
)
SELECT d.file_name, NOT d.loaded AS skipped,
       CAST(coalesce(rd.n, 0) AS BIGINT) AS rows_read,
       CAST(CASE WHEN d.loaded THEN coalesce(rd.s, 0) ELSE 0 END AS BIGINT) AS subtotal_rows,
       CAST(CASE WHEN d.loaded THEN (SELECT count(*) FROM facts f WHERE f.source_file = d.file_name) ELSE 0 END AS BIGINT) AS fact_rows,
       CAST(CASE WHEN d.loaded THEN (SELECT count(*) FROM fm WHERE fm.source_file = d.file_name) ELSE 0 END AS BIGINT) AS new_providers,
       CAST(CASE WHEN d.loaded THEN (SELECT count(*) FROM fc WHERE fc.source_file = d.file_name) ELSE 0 END AS BIGINT) AS new_commissioners
FROM decided d LEFT JOIN rd ON rd.source_file = d.file_name
WHERE d.matches AND d.has_lines
