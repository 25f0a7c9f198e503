WITH selected AS (
    SELECT * FROM staged_rows WHERE report_date >= '2025-03-25'
), feeds AS (
    SELECT feed,
           CASE WHEN feed NOT IN (SELECT feed FROM selected) THEN 'empty'
                WHEN feed IN (SELECT feed FROM selected ANTI JOIN state_roster USING (state_name))
                THEN 'aborted'
                ELSE 'loaded' END AS status
    FROM (SELECT DISTINCT feed FROM staged_rows)
), winners AS (
    SELECT feed, report_date, state_name
    FROM selected JOIN feeds USING (feed)
    WHERE status = 'loaded'
    QUALIFY row_number() OVER (PARTITION BY report_date, state_name ORDER BY stage_no DESC) = 1
)
SELECT feed, status,
       count(report_date) - count(state_id) AS rows_inserted,
       count(state_id) AS rows_updated,
       min(report_date) AS first_date,
       max(report_date) AS last_date
FROM feeds
LEFT JOIN winners USING (feed)
LEFT JOIN (
    SELECT report_date, state_name, state_id FROM fact_state_daily JOIN dim_state USING (state_id)
) USING (report_date, state_name)
GROUP BY ALL
