-- uses: gated_facts
SELECT f.grid_code, state_name, gap_days,
       count(*) AS days_survived,
       count(*) FILTER (energy_met_mu = 0) AS zero_value_days,
       count(*) / gap_days AS survival_share
FROM (
    SELECT *, count(DISTINCT report_date) OVER (PARTITION BY grid_code) AS gap_days
    FROM gated_facts
    WHERE NOT is_complete
) f
JOIN dim_state USING (state_id)
WHERE energy_met_mu IS NOT NULL
GROUP BY f.grid_code, state_name, gap_days
