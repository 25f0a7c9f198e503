-- uses: gated_facts
SELECT grid_code,
       total::DOUBLE AS total_energy_met_mu,
       prior::DOUBLE AS prior_year_mu,
       (coalesce(total, 0) - prior)::DOUBLE / nullif(prior, 0)::DOUBLE AS energy_yoy,
       shortage::DOUBLE / nullif(coalesce(total, 0) + shortage, 0)::DOUBLE AS shortage_rate,
       highest::DOUBLE AS peak_demand_max_mw
FROM (
    SELECT f.grid_code,
           sum(gated_energy) FILTER (is_selected) AS total,
           sum(gated_energy) FILTER (report_date BETWEEN '2023-06-10' AND '2024-02-29') AS prior,
           sum(gated_shortage) FILTER (is_selected) AS shortage,
           max(peak_demand_mw) FILTER (is_selected) AS highest
    FROM (
        SELECT *, report_date BETWEEN '2024-06-10' AND '2025-02-28' AS is_selected FROM gated_facts
    ) f
    JOIN dim_state USING (state_id)
    WHERE is_ut
    GROUP BY ALL
    HAVING bool_or(is_selected)
)
