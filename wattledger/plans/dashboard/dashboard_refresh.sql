-- uses: gated_facts
WITH members AS (
    SELECT f.*,
           unnest(['grid', 'region', 'state']) AS level,
           unnest([f.grid_code, region_code, state_name]) AS member
    FROM gated_facts f LEFT JOIN dim_state USING (state_id)
), days AS (
    SELECT grid_code, level, member, fin_year, year_start, report_date,
           sum(gated_energy) AS day_energy,
           sum(gated_shortage) AS day_shortage,
           max(peak_demand_mw) AS day_peak
    FROM members
    WHERE member IS NOT NULL
    GROUP BY ALL
), years AS (
    SELECT grid_code, level, member, fin_year, year_start,
           sum(day_energy) AS total, sum(day_shortage) AS shortage, max(day_peak) AS highest,
           count(*) AS day_count,
           least(make_date(year_start + 1, 3, 31), (SELECT max(report_date) FROM days)) AS closes
    FROM days
    GROUP BY grid_code, level, member, fin_year, year_start
), looked_back AS (
    SELECT y.*,
           sum(day_energy) FILTER (
               d.year_start = y.year_start - 1
               AND report_date <= CASE WHEN closes = last_day(closes)
                                       THEN last_day(closes - INTERVAL 1 YEAR)
                                       ELSE closes - INTERVAL 1 YEAR END
           ) AS prior,
           avg(day_energy::DOUBLE) FILTER (report_date BETWEEN closes - 29 AND closes) AS recent
    FROM years y JOIN days d USING (grid_code, level, member)
    GROUP BY ALL
)
SELECT grid_code, fin_year, level, member,
       total::DOUBLE AS total_energy_met_mu,
       highest::DOUBLE AS peak_demand_max_mw,
       (coalesce(total, 0) - prior)::DOUBLE / nullif(prior, 0)::DOUBLE AS energy_yoy,
       shortage::DOUBLE / nullif(coalesce(total, 0) + shortage, 0)::DOUBLE AS shortage_rate,
       highest::DOUBLE / (nullif(total, 0)::DOUBLE * 1000 / (24 * day_count)) AS peak_to_avg_ratio,
       recent AS rolling_avg_30d_mu
FROM looked_back
