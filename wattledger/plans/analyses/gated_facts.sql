-- The facts with the completeness of their grid's day.
-- uses: exact_facts
SELECT *,
       CASE WHEN is_complete THEN energy_met_mu END AS gated_energy,
       CASE WHEN is_complete THEN energy_shortage_mu END AS gated_shortage
FROM (
    SELECT *,
           34 * count(energy_met_mu) OVER (PARTITION BY grid_code, report_date)
               >= 30 * (SELECT count(*) FROM dim_state s WHERE s.grid_code = f.grid_code)
               AS is_complete
    FROM exact_facts f
)
