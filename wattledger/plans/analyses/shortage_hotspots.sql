-- uses: exact_facts
SELECT state_name, quarter,
       count(*) AS days_in_quarter,
       count(*) FILTER (energy_shortage_mu > 0) AS shortage_days,
       round((shortage_days * 10000 // days_in_quarter) / 10) / 10 AS pct_days_with_shortage
FROM exact_facts JOIN dim_state USING (state_id)
GROUP BY state_name, quarter
HAVING 100 * shortage_days >= 15 * days_in_quarter
