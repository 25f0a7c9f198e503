SELECT report_date, state_name, stage_no,
       (f.energy_met_mu IS DISTINCT FROM n.energy_met_mu)::INT
           + (f.energy_shortage_mu IS DISTINCT FROM n.energy_shortage_mu)::INT
           + (f.peak_demand_mw IS DISTINCT FROM n.peak_demand_mw)::INT
           + (f.peak_met_mw IS DISTINCT FROM n.peak_met_mw)::INT AS measures_changed,
       (f.energy_met_mu IS NOT NULL AND n.energy_met_mu IS NULL)::INT
           + (f.energy_shortage_mu IS NOT NULL AND n.energy_shortage_mu IS NULL)::INT
           + (f.peak_demand_mw IS NOT NULL AND n.peak_demand_mw IS NULL)::INT
           + (f.peak_met_mw IS NOT NULL AND n.peak_met_mw IS NULL)::INT AS measures_erased,
       f.energy_met_mu::DOUBLE AS old_energy_met_mu,
       n.energy_met_mu::DOUBLE AS new_energy_met_mu,
       (make_timestamp(epoch_us(staged_at))::DATE - report_date)::INT AS days_late
FROM (
    SELECT *
    FROM staged_rows
    QUALIFY row_number() OVER (PARTITION BY report_date, state_name ORDER BY stage_no DESC) = 1
) n
JOIN dim_state USING (state_name)
JOIN fact_state_daily f USING (report_date, state_id)
WHERE measures_changed > 0
