, ranked AS (
    SELECT chunk, period_date, min(file_name) AS old_file, arg_max(file_name, {'at': received_at, 'name': file_name}) AS new_file
    FROM manifest WHERE matches AND has_lines GROUP BY chunk, period_date
), pairs AS (SELECT * FROM ranked WHERE old_file <> new_file),
sides AS (
    SELECT *, old_file AS source_file, 'old' AS side FROM pairs UNION ALL SELECT *, new_file, 'new' FROM pairs
), lines AS (
    SELECT * EXCLUDE (line_no) FROM waitlist_rows
    WHERE source_file IN (SELECT source_file FROM sides) AND treatment_function_code <> 'C_999' GROUP BY ALL
), counted AS (
    SELECT u.source_file, u.provider_org_code AS provider_code, sum(u.n) AS t, sum(CASE WHEN b.breach_flag THEN u.n ELSE 0 END) AS b
    FROM (UNPIVOT lines ON COLUMNS('^gt_[0-9]') INTO NAME source_column VALUE n) u JOIN bands b USING (source_column)
    WHERE u.n > 0 GROUP BY ALL
), both_sides AS (
    SELECT old_file, new_file, period_date, provider_code,
           CAST(coalesce(sum(t) FILTER (WHERE side = 'old'), 0) AS BIGINT) AS ot, coalesce(sum(b) FILTER (WHERE side = 'old'), 0) AS ob,
           CAST(coalesce(sum(t) FILTER (WHERE side = 'new'), 0) AS BIGINT) AS nt, coalesce(sum(b) FILTER (WHERE side = 'new'), 0) AS nb
    FROM sides JOIN counted USING (source_file) GROUP BY ALL
)
SELECT old_file, new_file, period_date, provider_code, ot, nt,
       CASE WHEN ot > 0 THEN CAST((20000 * ob + ot) // (2 * ot) AS DOUBLE) / 100 END,
       CASE WHEN nt > 0 THEN CAST((20000 * nb + nt) // (2 * nt) AS DOUBLE) / 100 END
FROM both_sides
