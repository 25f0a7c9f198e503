-- The facts with their calendar, and their measures as whole ten-thousandths. With those,
-- round((n * 10^(k + 1) // d) / 10) / 10^k is n / d rounded exactly to k places.
SELECT *,
       year_start || '-' || (year_start + 1) AS fin_year
FROM (
    SELECT *,
           (energy_met_mu::DECIMAL(28, 4) * 10000)::HUGEINT AS energy,
           (peak_demand_mw::DECIMAL(28, 4) * 10000)::HUGEINT AS peak,
           (peak_met_mw::DECIMAL(28, 4) * 10000)::HUGEINT AS peak_met,
           date_trunc('month', report_date)::DATE AS month,
           date_trunc('quarter', report_date)::DATE AS quarter,
           year(report_date) - (month(report_date) < 4)::INT AS year_start,
           isodow(report_date) >= 6 AS is_weekend,
           CASE WHEN month(report_date) BETWEEN 3 AND 6 THEN 'Summer'
                WHEN month(report_date) BETWEEN 7 AND 9 THEN 'Monsoon'
                ELSE 'Winter' END AS season
    FROM fact_state_daily
)
