-- uses: exact_facts
SELECT grid_code, month,
       total / 10000 AS national_energy_met_mu,
       prior / 10000 AS prior_year_mu,
       round(((total - prior) * 100000 // nullif(prior, 0)) / 10) / 100 AS yoy_growth_pct
FROM (
    SELECT grid_code, month, sum(energy) AS total,
           lag(sum(energy), 12) OVER (PARTITION BY grid_code ORDER BY month) AS prior
    FROM exact_facts
    GROUP BY grid_code, month
)
