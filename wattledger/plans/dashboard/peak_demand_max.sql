-- uses: exact_facts
SELECT f.grid_code, region_code, fin_year, max(peak_demand_mw)::DOUBLE AS peak_demand_max_mw
FROM exact_facts f JOIN dim_state USING (state_id)
GROUP BY ALL
