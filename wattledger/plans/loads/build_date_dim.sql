SELECT date_id,
       year(date_id)::INT AS year, month(date_id)::INT AS month, day(date_id)::INT AS day,
       (isodow(date_id) - 1)::INT AS day_of_week,
       isodow(date_id) >= 6 AS is_weekend,
       year(date_id - INTERVAL 3 MONTH) || '-' || year(date_id + INTERVAL 9 MONTH) AS fin_year,
       CASE WHEN month(date_id) BETWEEN 3 AND 6 THEN 'Summer'
            WHEN month(date_id) BETWEEN 7 AND 9 THEN 'Monsoon'
            ELSE 'Winter' END AS season
FROM (
    SELECT unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE
               AS date_id
    FROM (SELECT report_date FROM fact_state_daily UNION SELECT report_date FROM staged_rows)
)
