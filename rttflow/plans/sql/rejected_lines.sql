, lines AS (SELECT DISTINCT * FROM kept),
firsts AS (SELECT source_file, line_no FROM distinct_lines),
negative AS (
    SELECT DISTINCT source_file, line_no
    FROM (UNPIVOT lines ON COLUMNS('^gt_[0-9]') INTO NAME source_column VALUE cell)
    WHERE cell < 0
),
flagged AS (
    SELECT l.source_file, l.line_no,
           CASE WHEN f.line_no IS NULL THEN 'repeated_line'
                WHEN l.treatment_function_code IS NULL THEN 'null_specialty_code'
                WHEN n.line_no IS NOT NULL THEN 'negative_count' END AS reason
    FROM lines l
    LEFT JOIN firsts f ON f.source_file = l.source_file AND f.line_no = l.line_no
    LEFT JOIN negative n ON n.source_file = l.source_file AND n.line_no = l.line_no
)
SELECT source_file, line_no, reason FROM flagged WHERE reason IS NOT NULL
