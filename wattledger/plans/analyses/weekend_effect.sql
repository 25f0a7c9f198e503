-- uses: exact_facts
SELECT grid_code, region_code,
       round((work // nullif(100 * work_n, 0)) / 10) / 10 AS avg_weekday_demand_mw,
       round((rest // nullif(100 * rest_n, 0)) / 10) / 10 AS avg_weekend_demand_mw,
       round(((rest * work_n - work * rest_n) * 100000 // nullif(work * rest_n, 0)) / 10) / 100
           AS pct_difference
FROM (
    SELECT s.grid_code, region_code,
           sum(peak) FILTER (NOT is_weekend) AS work,
           count(peak) FILTER (NOT is_weekend) AS work_n,
           sum(peak) FILTER (is_weekend) AS rest,
           count(peak) FILTER (is_weekend) AS rest_n
    FROM exact_facts JOIN dim_state s USING (state_id)
    GROUP BY ALL
    HAVING count(DISTINCT is_weekend) = 2
)
