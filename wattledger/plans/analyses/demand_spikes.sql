-- uses: spike_baselines
SELECT state_name, report_date,
       peak / 10000 AS peak_demand_mw,
       round((total // (100 * n)) / 10) / 10 AS trailing_90d_mean_mw,
       round(deviation / 1000) / 10 AS trailing_90d_stddev_mw,
       true AS is_outlier
FROM spike_baselines
