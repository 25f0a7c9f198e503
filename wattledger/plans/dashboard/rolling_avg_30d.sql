-- uses: national_daily, table_days
SELECT grid_code, report_date,
       avg(national_energy_met_mu) OVER recent AS rolling_avg_30d_mu,
       count(national_energy_met_mu) OVER recent AS days_used
FROM (
    SELECT grid_code, unnest((SELECT days FROM table_days)) AS report_date
    FROM (SELECT DISTINCT grid_code FROM fact_state_daily)
)
LEFT JOIN national_daily USING (grid_code, report_date)
WINDOW recent AS (PARTITION BY grid_code ORDER BY report_date ROWS 29 PRECEDING)
