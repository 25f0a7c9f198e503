-- uses: spike_baselines, rolling_peaks
SELECT state_name, report_date, peak_demand_mw,
       (total / n + 2 * deviation) / 10000 AS threshold_mw,
       peak_demand_mw = rolling_30d_max_mw AS is_30_report_high
FROM spike_baselines JOIN rolling_peaks USING (state_name, report_date)
