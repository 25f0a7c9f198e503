SELECT coalesce(
           state_id,
           (SELECT coalesce(max(state_id), 0) FROM dim_state)
               + row_number() OVER (PARTITION BY state_id IS NULL ORDER BY roster_no)
       ) AS state_id,
       state_name,
       coalesce(r.grid_code, s.grid_code) AS grid_code,
       coalesce(r.region_code, s.region_code) AS region_code,
       coalesce(r.is_ut, s.is_ut) AS is_ut,
       CASE WHEN roster_no IS NULL THEN 'kept'
            WHEN s.state_id IS NULL THEN 'inserted'
            ELSE 'updated' END AS action
FROM dim_state s FULL JOIN state_roster r USING (state_name)
