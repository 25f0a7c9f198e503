-- uses: load_factor, shortage_hotspots
SELECT grid_code, state_name, l.load_factor, hotspot_quarters,
       (row_number() OVER (
           PARTITION BY grid_code ORDER BY l.load_factor, hotspot_quarters DESC, state_name
       ))::INT AS priority
FROM (SELECT state_name, count(*) AS hotspot_quarters FROM shortage_hotspots GROUP BY ALL)
JOIN load_factor l USING (state_name)
JOIN dim_state USING (state_name)
WHERE l.load_factor IS NOT NULL
