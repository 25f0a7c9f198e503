-- uses: stream_weather_load
SELECT report_date, state_id,
       if(response_id IS NULL, kept.tmax_c::DOUBLE, loaded.tmax_c) AS tmax_c,
       if(response_id IS NULL, kept.tmin_c::DOUBLE, loaded.tmin_c) AS tmin_c,
       if(response_id IS NULL, kept.tmean_c::DOUBLE, loaded.tmean_c) AS tmean_c,
       CASE WHEN response_id IS NULL THEN 'kept'
            WHEN kept.state_id IS NULL THEN 'inserted'
            ELSE 'updated' END AS action
FROM fact_weather_daily kept FULL JOIN stream_weather_load loaded USING (report_date, state_id)
