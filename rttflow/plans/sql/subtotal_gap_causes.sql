, numbered_lines AS (SELECT DISTINCT * FROM kept),
repeated AS (
    SELECT COLUMNS(lambda c: NOT regexp_matches(c, '^gt_[0-9]')), coalesce(COLUMNS('^gt_[0-9]'), 0) AS "\0"
    FROM (SELECT * EXCLUDE (line_no), count(*) AS times FROM numbered_lines GROUP BY ALL)
),
long_cells AS (
    SELECT source_file, period, provider_org_code AS p, commissioner_org_code AS c, rtt_part_type AS part, source_column,
           treatment_function_code AS code, times, CAST(n AS BIGINT) AS n
    FROM (UNPIVOT repeated ON COLUMNS('^gt_[0-9]') INTO NAME source_column VALUE n)
), sums AS (
    SELECT source_file, period, p, c, part, source_column, count(*) FILTER (WHERE code = 'C_999') AS subtotals,
           coalesce(sum(n) FILTER (WHERE code = 'C_999'), 0) AS s, coalesce(sum(n) FILTER (WHERE code IS DISTINCT FROM 'C_999'), 0) AS d,
           coalesce(sum(n * times) FILTER (WHERE code = 'C_999'), 0) AS sr, coalesce(sum(n * times) FILTER (WHERE code IS DISTINCT FROM 'C_999'), 0) AS dr,
           coalesce(sum(n) FILTER (WHERE code IS NULL), 0) AS u, min(n) AS lowest
    FROM long_cells GROUP BY ALL
), whole AS (SELECT *, min(lowest) OVER (PARTITION BY source_file, period, p, c, part) AS least FROM sums)
SELECT w.source_file, w.period, w.p, w.c, w.part, w.source_column, CAST(w.s AS BIGINT), CAST(w.d AS BIGINT),
       CASE WHEN w.sr = w.dr THEN 'repeated_line'
            WHEN w.s = w.d - w.u OR w.s + w.u = w.d - w.u THEN 'null_specialty_code'
            WHEN w.least < 0 THEN 'negative_count'
            WHEN w.c IS NOT NULL AND w.s > w.d AND w.s - w.d <= coalesce(o.d, 0) THEN 'null_commissioner'
            ELSE 'unexplained' END
FROM whole w LEFT JOIN sums o ON o.c IS NULL AND o.source_file = w.source_file AND o.period = w.period AND o.p = w.p
     AND o.part = w.part AND o.source_column = w.source_column
WHERE w.subtotals > 0 AND w.s <> w.d
