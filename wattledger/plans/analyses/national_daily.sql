-- uses: gated_facts
SELECT grid_code, report_date,
       sum(gated_energy)::DOUBLE AS national_energy_met_mu,
       count(energy_met_mu) AS states_reporting
FROM gated_facts
GROUP BY ALL
