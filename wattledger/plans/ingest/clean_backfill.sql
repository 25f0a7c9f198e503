-- uses: history_lines
SELECT report_date, state_name, feed,
       energy_met::DOUBLE AS energy_met_mu,
       energy_shortage::DOUBLE AS energy_shortage_mu,
       (max_demand_met + coalesce(shortage_during_peak, 0))::DOUBLE AS peak_demand_mw,
       max_demand_met::DOUBLE AS peak_met_mw
FROM history_lines
WHERE reason IS NULL
