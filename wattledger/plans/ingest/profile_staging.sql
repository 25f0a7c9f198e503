-- uses: history_lines
SELECT feed,
       count(*) AS lines_read,
       count(*) FILTER (kept) AS rows_written,
       min(report_date) FILTER (kept) AS first_date,
       max(report_date) FILTER (kept) AS last_date,
       count(DISTINCT state_name) FILTER (kept) AS states_covered,
       count(*) FILTER (kept AND energy_met IS NULL) AS null_energy_met,
       count(*) FILTER (kept AND energy_shortage IS NULL) AS null_energy_shortage,
       count(*) FILTER (kept AND max_demand_met IS NULL) AS null_peak_demand,
       count(*) FILTER (kept AND max_demand_met IS NULL) AS null_peak_met,
       count(excluded) AS excluded_rows,
       coalesce(string_agg(DISTINCT excluded, '|' ORDER BY excluded), '') AS excluded_names
FROM (
    SELECT *, reason IS NULL AS kept, CASE WHEN reason = 'non_state' THEN spelling END AS excluded
    FROM history_lines
)
GROUP BY feed
