-- uses: coverage_audit, national_trend, state_ranking, rolling_peaks
-- uses: shortage_hotspots, weekend_effect, seasonal_profile, demand_spikes
-- uses: growth_leaders, load_factor, dashboard_daily, national_daily
SELECT 'coverage_audit' AS analysis, count(*) AS row_count FROM coverage_audit
UNION ALL SELECT 'national_trend', count(*) FROM national_trend
UNION ALL SELECT 'state_ranking', count(*) FROM state_ranking
UNION ALL SELECT 'rolling_peaks', count(*) FROM rolling_peaks
UNION ALL SELECT 'shortage_hotspots', count(*) FROM shortage_hotspots
UNION ALL SELECT 'weekend_effect', count(*) FROM weekend_effect
UNION ALL SELECT 'seasonal_profile', count(*) FROM seasonal_profile
UNION ALL SELECT 'demand_spikes', count(*) FROM demand_spikes
UNION ALL SELECT 'growth_leaders', count(*) FROM growth_leaders
UNION ALL SELECT 'load_factor', count(*) FROM load_factor
UNION ALL SELECT 'dashboard_daily', count(*) FROM dashboard_daily
UNION ALL SELECT 'national_daily', count(*) FROM national_daily
