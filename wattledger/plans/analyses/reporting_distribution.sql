-- uses: gated_facts
SELECT grid_code, states_reporting,
       count(*) AS day_count,
       count(*) / sum(count(*)) OVER (PARTITION BY grid_code) AS share_of_days,
       is_complete
FROM (
    SELECT grid_code, report_date, is_complete, count(energy_met_mu) AS states_reporting
    FROM gated_facts
    GROUP BY ALL
)
GROUP BY grid_code, states_reporting, is_complete
