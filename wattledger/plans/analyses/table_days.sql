-- One row, whose `days` lists every date from the earliest fact to the latest.
SELECT generate_series(min(report_date), max(report_date), INTERVAL 1 DAY)::DATE[] AS days
FROM fact_state_daily
