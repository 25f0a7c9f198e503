-- uses: exact_facts
SELECT state_name,
       round((sum(peak_met) // nullif(100 * count(peak_met), 0)) / 10) / 10 AS avg_peak_met_mw,
       round((sum(energy) * 10 // nullif(24 * count(energy), 0)) / 10) / 10 AS avg_demand_mw,
       round((sum(energy) * count(peak_met) * 10000000
              // nullif(24 * count(energy) * sum(peak_met), 0)) / 10) / 1000 AS load_factor
FROM exact_facts JOIN dim_state USING (state_id)
GROUP BY ALL
