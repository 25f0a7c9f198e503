-- uses: exact_facts
SELECT report_date, state_name, f.grid_code, region_code,
       energy_met_mu::DOUBLE AS energy_met_mu,
       energy_shortage_mu::DOUBLE AS energy_shortage_mu,
       peak_demand_mw::DOUBLE AS peak_demand_mw,
       peak_met_mw::DOUBLE AS peak_met_mw,
       tmean_c::DOUBLE AS tmean_c,
       is_weekend, season, fin_year,
       count(f.energy_met_mu) OVER grid_day AS states_reporting_energy,
       34 * count(f.energy_met_mu) OVER grid_day
           >= 30 * (SELECT count(*) FROM dim_state s WHERE s.grid_code = f.grid_code)
           AS is_complete_day
FROM exact_facts f
JOIN dim_state USING (state_id)
LEFT JOIN fact_weather_daily USING (state_id, report_date)
WINDOW grid_day AS (PARTITION BY f.grid_code, report_date)
