-- uses: read_weather_json, verify_state_ids
SELECT report_date, state_id, response_id,
       try_cast(tmax_c AS DECIMAL(18, 4))::DOUBLE AS tmax_c,
       try_cast(tmin_c AS DECIMAL(18, 4))::DOUBLE AS tmin_c,
       try_cast(tmean_c AS DECIMAL(18, 4))::DOUBLE AS tmean_c
FROM read_weather_json
WHERE city IN (SELECT city FROM weather_cities ANTI JOIN verify_state_ids USING (feed))
QUALIFY row_number() OVER (
    PARTITION BY report_date, state_id ORDER BY response_id DESC, day_no DESC
) = 1
