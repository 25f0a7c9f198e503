WITH keyed AS (
    SELECT 'dim_state' AS table_name, [state_id::VARCHAR] AS key,
           state_id IS NULL OR state_name IS NULL OR region_code IS NULL AS has_null,
           row_number() OVER (PARTITION BY state_name) > 1 AS breaks_own_rule
    FROM dim_state
    UNION ALL
    SELECT 'fact_state_daily', [report_date::VARCHAR, state_id::VARCHAR],
           report_date IS NULL OR state_id IS NULL,
           NOT EXISTS (SELECT 1 FROM dim_state s WHERE s.state_id = t.state_id)
    FROM fact_state_daily t
    UNION ALL
    SELECT 'fact_weather_daily', [report_date::VARCHAR, state_id::VARCHAR],
           report_date IS NULL OR state_id IS NULL,
           NOT EXISTS (SELECT 1 FROM dim_state s WHERE s.state_id = t.state_id)
    FROM fact_weather_daily t
    UNION ALL
    SELECT 'staged_rows', [report_date::VARCHAR, state_name],
           report_date IS NULL OR state_name IS NULL,
           NOT EXISTS (SELECT 1 FROM dim_state s WHERE s.state_name = t.state_name)
    FROM staged_rows t
), counted AS (
    SELECT table_name, count(key) AS rows_checked,
           [count(key) - count(DISTINCT key), count(*) FILTER (has_null),
            count(*) FILTER (breaks_own_rule)] AS counts
    FROM (
        SELECT unnest(['dim_state', 'fact_state_daily', 'fact_weather_daily', 'staged_rows'])
                   AS table_name
    )
    LEFT JOIN keyed USING (table_name)
    GROUP BY table_name
)
SELECT table_name,
       unnest(['primary_key', 'not_null',
               if(table_name = 'dim_state', 'unique_name', 'state_reference')]) AS rule,
       rows_checked,
       unnest(counts) AS violations
FROM counted
