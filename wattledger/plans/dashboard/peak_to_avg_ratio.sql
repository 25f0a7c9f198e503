-- uses: gated_facts
SELECT state_name, season,
       count(DISTINCT report_date) AS day_count,
       sum(gated_energy)::DOUBLE * 1000 / (24 * day_count) AS avg_demand_mw,
       max(peak_demand_mw)::DOUBLE AS peak_demand_max_mw,
       peak_demand_max_mw / nullif(avg_demand_mw, 0) AS peak_to_avg_ratio
FROM gated_facts JOIN dim_state USING (state_id)
GROUP BY state_name, season
