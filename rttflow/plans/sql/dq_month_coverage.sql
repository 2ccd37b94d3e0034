SELECT CAST(count(DISTINCT period_date) AS BIGINT) AS months_loaded,
       min(period_date) AS earliest_month, max(period_date) AS latest_month,
       CAST(date_diff('month', min(period_date), max(period_date)) + 1 AS INTEGER) AS months_expected_if_no_gap
FROM facts
