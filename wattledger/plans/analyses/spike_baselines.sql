-- The facts whose peak lies over two sample deviations above the mean of the 90 rows before.
-- uses: exact_facts
SELECT *, sqrt((n * squares - total * total) / (n * (n - 1))) AS deviation
FROM (
    SELECT state_id, state_name, report_date, peak,
           count(peak) OVER earlier AS n,
           sum(peak) OVER earlier AS total,
           sum(peak * peak) OVER earlier AS squares
    FROM exact_facts JOIN dim_state USING (state_id)
    WINDOW earlier AS (
        PARTITION BY state_id ORDER BY report_date ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING
    )
)
WHERE n >= 2
  AND n * peak > total
  AND (n * peak - total) * (n * peak - total) * (n - 1) > 4 * n * (n * squares - total * total)
