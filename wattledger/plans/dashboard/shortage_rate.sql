-- uses: gated_facts
SELECT state_name, fin_year,
       sum(gated_shortage)::DOUBLE AS shortage_mu,
       sum(gated_energy)::DOUBLE AS total_energy_met_mu,
       shortage_mu / nullif(coalesce(sum(gated_energy), 0) + sum(gated_shortage), 0)::DOUBLE
           AS shortage_rate
FROM gated_facts JOIN dim_state USING (state_id)
GROUP BY state_name, fin_year
