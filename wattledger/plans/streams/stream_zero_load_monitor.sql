-- uses: zero_load_monitor
SELECT feed,
       count(*) AS run_count,
       count(*) FILTER (status = 'outage') AS outage_count,
       count(*) FILTER (status = 'fail') AS fail_count,
       arg_max(m.zero_streak, run_id) AS zero_streak,
       max(m.zero_streak) AS longest_zero_streak,
       arg_max(status, run_id) AS last_status
FROM zero_load_monitor m
GROUP BY feed
