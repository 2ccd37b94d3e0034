SELECT DISTINCT period, CAST(strptime(replace(period, 'RTT-', ''), '%B-%Y') AS DATE) AS period_date FROM kept
