-- uses: exact_facts, shortage_hotspots
WITH numbered AS (
    SELECT state_name,
           4 * year(quarter) + quarter(quarter)
               - row_number() OVER (PARTITION BY state_name ORDER BY quarter) AS run
    FROM shortage_hotspots
), runs AS (
    SELECT state_name, sum(length) AS hotspots, max(length) AS longest
    FROM (SELECT state_name, run, count(*) AS length FROM numbered GROUP BY ALL)
    GROUP BY ALL
), observed AS (
    SELECT s.grid_code, state_name, count(DISTINCT quarter) AS quarters_observed
    FROM exact_facts JOIN dim_state s USING (state_id)
    GROUP BY ALL
)
SELECT grid_code, state_name, quarters_observed,
       coalesce(hotspots, 0)::BIGINT AS hotspot_quarters,
       coalesce(longest, 0) AS longest_run,
       (rank() OVER (PARTITION BY grid_code ORDER BY hotspots DESC NULLS LAST))::INT AS rank
FROM observed LEFT JOIN runs USING (state_name)
