-- Every distinct weather response with its arrays, and with the reason if it cannot be used.
WITH bodies AS (
    SELECT DISTINCT response_id, city, http_status,
           CASE WHEN json_valid(body) THEN body END::JSON AS document
    FROM weather_responses
), arrays AS (
    SELECT *,
           json_extract_string(document, '$.daily.time[*]') AS days,
           json_extract(document, '$.daily.temperature_2m_max[*]') AS highs,
           json_extract(document, '$.daily.temperature_2m_min[*]') AS lows,
           json_extract(document, '$.daily.temperature_2m_mean[*]') AS means,
           json_type(document, ['$.daily.time', '$.daily.temperature_2m_max',
                                '$.daily.temperature_2m_min', '$.daily.temperature_2m_mean'])
               AS kinds
    FROM bodies
)
SELECT *,
       CASE WHEN state_id IS NULL THEN 'unknown_city'
            WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN kinds IS DISTINCT FROM ['ARRAY', 'ARRAY', 'ARRAY', 'ARRAY'] THEN 'missing_field'
            WHEN len(list_distinct([len(days), len(highs), len(lows), len(means)])) > 1
            THEN 'uneven_arrays'
            WHEN len(days) > list_count(
                [try_cast(regexp_extract(day, '^\d{4}-\d\d-\d\d$') AS DATE) FOR day IN days]
            ) THEN 'bad_date' END AS reason
FROM arrays LEFT JOIN weather_cities USING (city)
