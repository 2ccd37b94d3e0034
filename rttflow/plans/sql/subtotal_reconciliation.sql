, u AS (
    SELECT source_file, period, provider_org_code, commissioner_org_code, rtt_part_type,
           treatment_function_code, source_column, CAST(patient_count AS BIGINT) AS cell
    FROM (UNPIVOT distinct_lines ON COLUMNS('^gt_[0-9]') INTO NAME source_column VALUE patient_count)
), subtotal_groups AS (
    SELECT DISTINCT source_file, period, provider_org_code, commissioner_org_code, rtt_part_type
    FROM distinct_lines WHERE treatment_function_code = 'C_999'
), g AS (
    SELECT source_file, period, provider_org_code, commissioner_org_code, rtt_part_type, source_column,
           CAST(coalesce(sum(cell) FILTER (WHERE treatment_function_code = 'C_999'), 0) AS BIGINT) AS subtotal,
           CAST(coalesce(sum(cell) FILTER (WHERE treatment_function_code IS DISTINCT FROM 'C_999'), 0) AS BIGINT) AS detail_sum
    FROM u GROUP BY ALL
)
SELECT g.source_file, g.period, g.provider_org_code AS provider_code, g.commissioner_org_code AS commissioner_code,
       g.rtt_part_type, g.source_column, g.subtotal, g.detail_sum
FROM g JOIN subtotal_groups s
  ON s.source_file = g.source_file AND s.period = g.period AND s.provider_org_code = g.provider_org_code
 AND s.commissioner_org_code IS NOT DISTINCT FROM g.commissioner_org_code AND s.rtt_part_type = g.rtt_part_type
WHERE g.subtotal <> g.detail_sum
