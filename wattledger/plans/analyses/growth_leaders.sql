-- uses: exact_facts
WITH full_years AS (
    SELECT state_id, year_start, sum(energy) AS total
    FROM exact_facts
    GROUP BY ALL
    HAVING count(*) >= 350
)
SELECT state_name,
       count(*) AS fy_pairs_used,
       round(round(avg(10000 * (b.total - a.total) / nullif(a.total, 0)), 8)) / 100
           AS avg_yoy_growth_pct
FROM full_years a
JOIN full_years b ON b.state_id = a.state_id AND b.year_start = a.year_start + 1
JOIN dim_state s ON s.state_id = a.state_id
GROUP BY ALL
