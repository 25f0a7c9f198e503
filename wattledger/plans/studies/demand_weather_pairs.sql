SELECT state_id, report_date, state_name,
       energy_met_mu::DOUBLE AS energy_met_mu,
       tmean_c::DOUBLE AS tmean_c
FROM fact_state_daily
JOIN fact_weather_daily USING (state_id, report_date)
JOIN dim_state USING (state_id)
