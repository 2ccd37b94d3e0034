, per AS (
    SELECT source_file, CAST(strptime(replace(period, 'RTT-', ''), '%B-%Y') AS DATE) AS period_date,
           CAST(count(*) AS BIGINT) AS lines
    FROM kept GROUP BY 1, 2
)
SELECT p.source_file AS file_name, d.period_date AS file_month, p.period_date, p.lines
FROM per p JOIN decided d ON d.file_name = p.source_file
WHERE p.period_date IS DISTINCT FROM d.period_date
