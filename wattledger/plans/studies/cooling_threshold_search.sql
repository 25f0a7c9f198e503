-- uses: demand_weather_pairs
SELECT state_name, count(*) AS day_count, threshold_c,
       regr_intercept(energy_met_mu, heat) AS base_mu,
       regr_slope(energy_met_mu, heat) AS slope_mu_per_degree,
       regr_r2(energy_met_mu, heat) AS r_squared
FROM (
    SELECT *, greatest(tmean_c - threshold_c, 0) AS heat
    FROM (SELECT *, unnest(range(18, 31))::INT AS threshold_c FROM demand_weather_pairs)
    WHERE energy_met_mu IS NOT NULL AND tmean_c IS NOT NULL
)
GROUP BY state_name, threshold_c
HAVING count(*) FILTER (heat > 0) >= 30
   AND count(*) FILTER (heat = 0) >= 30
   AND count(DISTINCT energy_met_mu) > 1
QUALIFY row_number() OVER (
    PARTITION BY state_name ORDER BY round(r_squared, 12) DESC, threshold_c
) = 1
