WITH due AS (
    SELECT feed,
           unnest(generate_series(DATE '2025-03-10', DATE '2025-05-15', INTERVAL 1 DAY))::DATE
               AS report_date
    FROM (SELECT feed FROM report_files UNION SELECT feed FROM load_runs)
), named AS (
    SELECT *,
           strftime(report_date, '%d.%m.%y_NLDC_PSP') AS stem,
           year(report_date) - (month(report_date) < 4)::INT AS year_start
    FROM due
)
SELECT feed, report_date,
       unnest([1, 2]) AS preference,
       year_start || '-' || (year_start + 1) || '/' || monthname(report_date) || '%20'
           || year(report_date) || '/' || stem || unnest(['.xls', '.pdf']) AS remote_path
FROM named n
WHERE NOT EXISTS (
    SELECT 1
    FROM report_files f
    WHERE f.feed = n.feed AND split_part(path, '/', -1) IN (stem || '.xls', stem || '.pdf')
)
