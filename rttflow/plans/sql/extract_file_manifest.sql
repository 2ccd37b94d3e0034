, counts AS (SELECT source_file, count(*) AS n FROM waitlist_rows GROUP BY 1)
SELECT d.file_name, d.received_at, d.matches, d.period_date,
       CAST(coalesce(c.n, 0) AS BIGINT) AS line_count, d.loaded
FROM decided d LEFT JOIN counts c ON c.source_file = d.file_name
