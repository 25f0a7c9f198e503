-- uses: gated_facts, table_days
WITH state_days AS (
    SELECT state_name, is_complete, energy_met_mu,
           count(energy_met_mu) OVER (PARTITION BY state_id ORDER BY report_date) AS values_so_far
    FROM (
        SELECT state_id, state_name, unnest((SELECT days FROM table_days)) AS report_date
        FROM dim_state
    )
    LEFT JOIN gated_facts USING (state_id, report_date)
)
SELECT state_name,
       count(*) FILTER (is_complete IS NULL) AS absent_days,
       count(is_complete) FILTER (energy_met_mu IS NULL) AS null_energy_days,
       count(energy_met_mu) FILTER (NOT is_complete) AS gated_days,
       count(energy_met_mu) FILTER (is_complete) AS usable_days,
       max(gap) AS longest_gap_days
FROM (
    SELECT *,
           count(*) FILTER (energy_met_mu IS NULL) OVER (PARTITION BY state_name, values_so_far)
               AS gap
    FROM state_days
)
GROUP BY ALL
