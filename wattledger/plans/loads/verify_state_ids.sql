SELECT city, feed, state_id, c.state_name AS assumed_name, s.state_name AS actual_name
FROM weather_cities c LEFT JOIN dim_state s USING (state_id)
WHERE c.state_name IS DISTINCT FROM s.state_name
