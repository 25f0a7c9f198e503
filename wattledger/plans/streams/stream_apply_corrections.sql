SELECT report_date, state_id, stage_no,
       energy_met_mu::DOUBLE AS energy_met_mu,
       energy_shortage_mu::DOUBLE AS energy_shortage_mu,
       peak_demand_mw::DOUBLE AS peak_demand_mw,
       peak_met_mw::DOUBLE AS peak_met_mw
FROM (
    SELECT * FROM fact_state_daily
    UNION ALL BY NAME
    SELECT * FROM staged_rows JOIN dim_state USING (state_name)
)
QUALIFY row_number() OVER (PARTITION BY report_date, state_id ORDER BY stage_no DESC NULLS LAST) = 1
