-- uses: fy_peak_ratio
WITH aged AS (
    SELECT *, dense_rank() OVER (PARTITION BY grid_code ORDER BY fin_year DESC) AS age
    FROM fy_peak_ratio
)
SELECT grid_code, state_name,
       p.fin_year AS prior_fy, r.fin_year AS recent_fy,
       p.peak_to_avg_ratio AS prior_ratio, r.peak_to_avg_ratio AS recent_ratio,
       recent_ratio - prior_ratio AS difference
FROM aged p JOIN aged r USING (grid_code, state_name)
WHERE p.age = 2 AND r.age = 1 AND difference IS NOT NULL
