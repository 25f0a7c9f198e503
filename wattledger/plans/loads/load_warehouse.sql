-- uses: build_state_dim, find_unmapped_states
SELECT report_date, state_id, grid_code,
       energy_met_mu::DOUBLE AS energy_met_mu,
       energy_shortage_mu::DOUBLE AS energy_shortage_mu,
       peak_demand_mw::DOUBLE AS peak_demand_mw,
       peak_met_mw::DOUBLE AS peak_met_mw,
       CASE WHEN stage_no IS NULL THEN 'kept'
            WHEN bool_or(stage_no IS NULL) OVER (PARTITION BY report_date, state_id) THEN 'updated'
            ELSE 'inserted' END AS action
FROM (
    SELECT * FROM fact_state_daily
    UNION ALL BY NAME
    SELECT staged_rows.*, state_id, grid_code
    FROM staged_rows JOIN build_state_dim USING (state_name)
    WHERE feed NOT IN (SELECT feed FROM find_unmapped_states)
)
QUALIFY row_number() OVER (PARTITION BY report_date, state_id ORDER BY stage_no DESC NULLS LAST) = 1
