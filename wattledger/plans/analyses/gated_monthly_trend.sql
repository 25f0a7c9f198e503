-- uses: gated_facts
WITH months AS (
    SELECT grid_code, month,
           sum(energy_met_mu)::DOUBLE AS ungated_mu,
           sum(gated_energy)::DOUBLE AS gated_mu,
           count(DISTINCT report_date) FILTER (is_complete) AS complete_days,
           gated_mu / nullif(complete_days, 0) AS avg_daily_mu
    FROM gated_facts
    GROUP BY grid_code, month
)
SELECT m.*, 100 * (m.avg_daily_mu - p.avg_daily_mu) / nullif(p.avg_daily_mu, 0) AS yoy_growth_pct
FROM months m
LEFT JOIN months p ON p.grid_code = m.grid_code AND p.month = m.month - INTERVAL 1 YEAR
