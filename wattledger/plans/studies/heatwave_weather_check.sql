-- uses: spike_baselines
SELECT s.state_name,
       count(peak) AS spike_days,
       count(*) - count(peak) AS other_days,
       count(peak) FILTER (tmean_c >= 24) AS hot_spike_days,
       avg(tmean_c::DOUBLE) FILTER (peak IS NOT NULL) AS avg_spike_tmean_c,
       avg(tmean_c::DOUBLE) FILTER (peak IS NULL) AS avg_other_tmean_c
FROM fact_state_daily
JOIN dim_state s USING (state_id)
JOIN fact_weather_daily USING (state_id, report_date)
LEFT JOIN spike_baselines USING (state_id, report_date)
WHERE peak_demand_mw IS NOT NULL AND tmean_c IS NOT NULL
GROUP BY ALL
