-- uses: exact_facts
SELECT state_name,
       round((summer // nullif(100 * summer_n, 0)) / 10) / 10 AS avg_summer_mw,
       round((monsoon // nullif(100 * monsoon_n, 0)) / 10) / 10 AS avg_monsoon_mw,
       round((winter // nullif(100 * winter_n, 0)) / 10) / 10 AS avg_winter_mw,
       round((summer * winter_n * 1000 // nullif(winter * summer_n, 0)) / 10) / 100
           AS summer_to_winter_ratio
FROM (
    SELECT state_name,
           sum(peak) FILTER (season = 'Summer') AS summer,
           count(peak) FILTER (season = 'Summer') AS summer_n,
           sum(peak) FILTER (season = 'Monsoon') AS monsoon,
           count(peak) FILTER (season = 'Monsoon') AS monsoon_n,
           sum(peak) FILTER (season = 'Winter') AS winter,
           count(peak) FILTER (season = 'Winter') AS winter_n
    FROM exact_facts JOIN dim_state USING (state_id)
    GROUP BY ALL
)
