SELECT state_name, expected_days, actual_days,
       expected_days - actual_days AS missing_days,
       round((missing_days * 100000 // expected_days) / 10) / 100 AS pct_missing
FROM (
    SELECT state_name, count(report_date) AS actual_days,
           (SELECT max(report_date) - min(report_date) + 1 FROM fact_state_daily) AS expected_days
    FROM dim_state LEFT JOIN fact_state_daily USING (state_id)
    GROUP BY state_name
)
WHERE expected_days IS NOT NULL
