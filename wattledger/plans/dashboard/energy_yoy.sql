-- uses: gated_facts
WITH bases AS (
    SELECT state_id, (month + INTERVAL 1 YEAR)::DATE AS compared, sum(gated_energy) AS prior
    FROM (SELECT *, max(report_date) OVER () AS latest FROM gated_facts)
    WHERE month + INTERVAL 1 YEAR <> date_trunc('month', latest)
       OR latest = last_day(latest)
       OR day(report_date) <= day(latest)
    GROUP BY ALL
)
SELECT state_name, month,
       total::DOUBLE AS current_mu,
       prior::DOUBLE AS prior_year_mu,
       (coalesce(total, 0) - prior)::DOUBLE / nullif(prior, 0)::DOUBLE AS energy_yoy
FROM (SELECT state_id, month, sum(gated_energy) AS total FROM gated_facts GROUP BY ALL) m
JOIN dim_state s ON s.state_id = m.state_id
LEFT JOIN bases b ON b.state_id = m.state_id AND compared = month
