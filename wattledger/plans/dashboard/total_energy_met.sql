-- uses: gated_facts
SELECT f.grid_code, region_code, month, sum(gated_energy)::DOUBLE AS total_energy_met_mu
FROM gated_facts f JOIN dim_state USING (state_id)
GROUP BY ALL
