-- uses: weather_answers
SELECT response_id,
       unnest(range(len(days)))::INT AS day_no,
       city, state_id,
       unnest(days)::DATE AS report_date,
       try_cast(unnest(highs) || '' AS DOUBLE) AS tmax_c,
       try_cast(unnest(lows) || '' AS DOUBLE) AS tmin_c,
       try_cast(unnest(means) || '' AS DOUBLE) AS tmean_c
FROM weather_answers
WHERE reason IS NULL
