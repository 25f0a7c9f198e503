-- uses: gated_facts, table_days
WITH days AS (
    SELECT f.grid_code, r.region_code, t.territory, report_date,
           sum(gated_energy) AS day_energy,
           sum(gated_shortage) AS day_shortage,
           max(peak_demand_mw) AS day_peak
    FROM gated_facts f JOIN dim_state s USING (state_id),
         unnest([s.region_code, 'ALL']) AS r (region_code),
         unnest([CASE is_ut WHEN true THEN 'yes' WHEN false THEN 'no' ELSE 'unknown' END, 'ALL'])
             AS t (territory)
    GROUP BY ALL
), calendar AS (
    SELECT day, year(day) - (month(day) < 4)::INT AS start,
           CASE WHEN month(day) BETWEEN 3 AND 6 THEN 'Summer'
                WHEN month(day) BETWEEN 7 AND 9 THEN 'Monsoon'
                ELSE 'Winter' END AS own_season
    FROM (SELECT unnest(days) AS day FROM table_days)
), choices AS (
    SELECT fin_year, season, list(DISTINCT date_trunc('month', day)) AS months, max(day) AS closes
    FROM calendar,
         unnest([start || '-' || (start + 1), 'ALL']) AS y (fin_year),
         unnest([own_season, 'ALL']) AS s (season)
    GROUP BY ALL
), ending AS (
    SELECT CASE WHEN max(day) = last_day(max(day)) THEN last_day(max(day) - INTERVAL 1 YEAR)
                ELSE max(day) - INTERVAL 1 YEAR END AS base_end
    FROM calendar
), marked AS (
    SELECT * EXCLUDE (months),
           list_contains(months, date_trunc('month', report_date)) AS is_selected,
           list_contains(months, date_trunc('month', report_date + INTERVAL 1 YEAR))
               AND report_date <= base_end AS is_base
    FROM days, choices, ending
), sums AS (
    SELECT grid_code, region_code, territory, fin_year, season,
           sum(day_energy) FILTER (is_selected) AS total,
           sum(day_shortage) FILTER (is_selected) AS shortage,
           max(day_peak) FILTER (is_selected) AS highest,
           count(*) FILTER (is_selected) AS day_count,
           sum(day_energy) FILTER (is_base) AS prior,
           avg(day_energy::DOUBLE) FILTER (report_date BETWEEN closes - 29 AND closes) AS recent
    FROM marked
    GROUP BY ALL
)
SELECT grid_code, region_code, territory, fin_year, season,
       total::DOUBLE AS total_energy_met_mu,
       highest::DOUBLE AS peak_demand_max_mw,
       (coalesce(total, 0) - prior)::DOUBLE / nullif(prior, 0)::DOUBLE AS energy_yoy,
       shortage::DOUBLE / nullif(coalesce(total, 0) + shortage, 0)::DOUBLE AS shortage_rate,
       highest::DOUBLE / (nullif(total, 0)::DOUBLE * 1000 / (24 * day_count)) AS peak_to_avg_ratio,
       recent AS rolling_avg_30d_mu
FROM sums
WHERE day_count > 0
