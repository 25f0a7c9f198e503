-- uses: clean_backfill
SELECT report_date, state_id, state_name, grid_code, region_code,
       year(report_date - INTERVAL 3 MONTH) || '-' || year(report_date + INTERVAL 9 MONTH)
           AS fin_year,
       CASE WHEN month(report_date) BETWEEN 3 AND 6 THEN 'Summer'
            WHEN month(report_date) BETWEEN 7 AND 9 THEN 'Monsoon'
            ELSE 'Winter' END AS season,
       energy_met_mu, energy_shortage_mu, peak_demand_mw, peak_met_mw
FROM clean_backfill
JOIN (SELECT *, row_number() OVER (ORDER BY roster_no) AS state_id FROM state_roster)
    USING (state_name)
WHERE feed NOT IN (SELECT feed FROM clean_backfill ANTI JOIN state_roster USING (state_name))
