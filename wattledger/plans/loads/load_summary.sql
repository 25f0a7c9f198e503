SELECT 'fact_state_daily' AS table_name,
       coalesce(s.grid_code, 'ALL') AS grid_code, coalesce(s.region_code, 'ALL') AS region_code,
       count(*) AS row_count, count(DISTINCT state_id) AS state_count,
       min(report_date) AS first_date, max(report_date) AS last_date
FROM fact_state_daily LEFT JOIN dim_state s USING (state_id)
GROUP BY GROUPING SETS ((s.grid_code, s.region_code), ())
HAVING s.grid_code IS NOT NULL OR grouping(s.grid_code) = 1
UNION ALL
SELECT 'fact_weather_daily' AS table_name,
       coalesce(s.grid_code, 'ALL') AS grid_code, coalesce(s.region_code, 'ALL') AS region_code,
       count(*) AS row_count, count(DISTINCT state_id) AS state_count,
       min(report_date) AS first_date, max(report_date) AS last_date
FROM fact_weather_daily LEFT JOIN dim_state s USING (state_id)
GROUP BY GROUPING SETS ((s.grid_code, s.region_code), ())
HAVING s.grid_code IS NOT NULL OR grouping(s.grid_code) = 1
