SELECT feed, state_name,
       count(DISTINCT stage_no) AS row_count,
       min(report_date) AS first_date,
       max(report_date) AS last_date
FROM staged_rows ANTI JOIN state_roster USING (state_name)
GROUP BY ALL
