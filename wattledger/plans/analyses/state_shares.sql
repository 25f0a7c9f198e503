-- Every state's total energy, with its rank and share in its grid.
-- uses: exact_facts
SELECT grid_code,
       (rank() OVER (PARTITION BY grid_code ORDER BY total DESC NULLS FIRST))::INT AS rank,
       state_name,
       total / 10000 AS total_energy_met_mu,
       round((total * 100000 // nullif(sum(total) OVER (PARTITION BY grid_code), 0)) / 10) / 100
           AS pct_share_national
FROM (
    SELECT s.grid_code, state_name, sum(energy) AS total
    FROM exact_facts JOIN dim_state s USING (state_id)
    GROUP BY ALL
)
