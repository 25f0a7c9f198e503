-- uses: gated_facts
SELECT state_name, s.grid_code,
       coalesce(target_name, state_name) AS map_display_name,
       sum(gated_energy)::DOUBLE AS total_energy_met_mu
FROM dim_state s
LEFT JOIN gated_facts USING (state_id)
LEFT JOIN name_rules ON raw_name = state_name AND rule_kind = 'map_label'
GROUP BY ALL
