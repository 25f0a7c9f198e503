SELECT state_name, report_date,
       f.peak_demand_mw::DOUBLE AS peak_demand_mw,
       (max(f.peak_demand_mw) OVER recent)::DOUBLE AS rolling_30d_max_mw
FROM fact_state_daily f JOIN dim_state USING (state_id)
WINDOW recent AS (PARTITION BY state_id ORDER BY report_date ROWS 29 PRECEDING)
