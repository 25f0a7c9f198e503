WITH days AS (
    SELECT grid_code,
           unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE
               AS report_date
    FROM fact_state_daily
    GROUP BY grid_code
), known AS (
    SELECT grid_code, report_date, sum(energy_met_mu)::DOUBLE AS total
    FROM fact_state_daily
    WHERE energy_met_mu IS NOT NULL
    GROUP BY ALL
)
SELECT d.grid_code, d.report_date,
       CASE WHEN a.report_date = d.report_date THEN a.total END AS observed_mu,
       CASE WHEN d.report_date - a.report_date > 3 THEN NULL
            WHEN a.report_date = d.report_date OR b.total IS NULL THEN a.total
            ELSE a.total + (b.total - a.total) * (d.report_date - a.report_date)
                                               / (b.report_date - a.report_date) END AS filled_mu
FROM days d
ASOF LEFT JOIN known a ON a.grid_code = d.grid_code AND d.report_date >= a.report_date
ASOF LEFT JOIN known b ON b.grid_code = d.grid_code AND d.report_date < b.report_date
