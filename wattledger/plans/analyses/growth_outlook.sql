-- uses: growth_leaders, state_shares
SELECT grid_code, state_name, avg_yoy_growth_pct,
       (rank() OVER (PARTITION BY grid_code ORDER BY avg_yoy_growth_pct DESC))::INT AS growth_rank,
       ln(2) / ln(1 + CASE WHEN avg_yoy_growth_pct > 0 THEN avg_yoy_growth_pct END / 100)
           AS doubling_years,
       pct_share_national
FROM growth_leaders JOIN state_shares USING (state_name)
WHERE avg_yoy_growth_pct IS NOT NULL
