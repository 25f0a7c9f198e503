-- uses: table_days
WITH cities AS (
    SELECT city, feed, lat, lon, dim_state.state_id
    FROM weather_cities JOIN dim_state USING (state_name)
), missing AS (
    SELECT city, feed, lat, lon, report_date,
           report_date - (row_number() OVER (PARTITION BY city ORDER BY report_date))::INT AS run
    FROM (SELECT *, unnest((SELECT days FROM table_days)) AS report_date FROM cities)
    ANTI JOIN fact_weather_daily USING (state_id, report_date)
)
SELECT city, feed, lat, lon,
       min(report_date) AS start_date,
       max(report_date) AS end_date,
       count(*)::INT AS day_count
FROM missing
GROUP BY city, feed, lat, lon, run
