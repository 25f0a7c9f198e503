-- uses: exact_facts
SELECT state_name, fin_year, s.grid_code,
       count(*) AS days_reported,
       max(peak) * 24 * count(energy) / nullif(1000 * sum(energy), 0) AS peak_to_avg_ratio
FROM exact_facts JOIN dim_state s USING (state_id)
GROUP BY ALL
HAVING count(*) >= 350
