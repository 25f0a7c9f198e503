-- uses: clean_backfill
SELECT report_date, state_name, stage_no,
       energy_met_mu::DOUBLE AS energy_met_mu,
       energy_shortage_mu::DOUBLE AS energy_shortage_mu,
       peak_demand_mw::DOUBLE AS peak_demand_mw,
       peak_met_mw::DOUBLE AS peak_met_mw
FROM (SELECT * FROM clean_backfill UNION ALL BY NAME SELECT * FROM staged_rows)
QUALIFY row_number() OVER (
    PARTITION BY report_date, state_name ORDER BY stage_no DESC NULLS LAST
) = 1
