SELECT grid_code, report_date,
       CASE WHEN 34 * count(energy_met_mu) >= 30 * grid_size
            THEN sum(energy_met_mu)::DOUBLE END AS national_energy_met_mu,
       count(energy_met_mu) AS states_reporting
FROM (
    SELECT *
    FROM staged_rows
    QUALIFY row_number() OVER (PARTITION BY report_date, state_name ORDER BY stage_no DESC) = 1
)
JOIN (SELECT *, count(*) OVER (PARTITION BY grid_code) AS grid_size FROM state_roster)
    USING (state_name)
GROUP BY grid_code, report_date, grid_size
