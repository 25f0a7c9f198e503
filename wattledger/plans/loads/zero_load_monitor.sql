WITH runs AS (
    SELECT DISTINCT run_id, feed, download_status = 'failed' AS is_outage,
           CASE WHEN download_status <> 'failed' THEN rows_loaded END AS loaded
    FROM load_runs
), spells AS (
    SELECT *, count(*) FILTER (loaded <> 0) OVER (PARTITION BY feed ORDER BY run_id) AS spell
    FROM runs
), streaks AS (
    SELECT *,
           count(*) FILTER (loaded = 0) OVER (PARTITION BY feed, spell ORDER BY run_id)
               AS zero_streak
    FROM spells
)
SELECT run_id, feed,
       CASE WHEN is_outage THEN 'outage'
            WHEN loaded IS NULL THEN 'error'
            WHEN loaded <> 0 THEN 'ok'
            WHEN zero_streak = 1 THEN 'warn'
            ELSE 'fail' END AS status,
       zero_streak,
       (status IN ('error', 'fail'))::INT AS exit_code
FROM streaks
