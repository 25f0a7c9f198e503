-- uses: demand_weather_pairs
WITH hot AS (
    SELECT state_name, tmean_c AS x, energy_met_mu AS y
    FROM demand_weather_pairs
    WHERE tmean_c >= 24 AND energy_met_mu IS NOT NULL
), lines AS (
    SELECT state_name, regr_intercept(y, x) AS a, regr_slope(y, x) AS b
    FROM hot
    GROUP BY ALL
    HAVING count(*) >= 3 AND count(DISTINCT x) >= 2
), residuals AS (
    SELECT state_name, a, b, count(*) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy,
           count(DISTINCT y) > 1 AS varies, round(sum((y - a - b * x) ** 2), 15) AS sse
    FROM hot JOIN lines USING (state_name)
    GROUP BY ALL
)
SELECT state_name, n AS day_count, a AS intercept_mu, b AS slope_mu_per_degree,
       CASE WHEN varies THEN 1 - sse / syy END AS r_squared,
       sqrt(sse / (n - 2) / sxx) AS slope_std_error,
       b / nullif(slope_std_error, 0) AS t_value
FROM residuals
