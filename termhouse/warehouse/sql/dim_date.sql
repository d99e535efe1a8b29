-- uses: load_lessons, load_actions
WITH dated AS (
    SELECT lesson_date AS day FROM load_lessons WHERE lesson_number IS NOT NULL
    UNION ALL
    SELECT action_ts::DATE FROM load_actions
)
SELECT strftime(day, '%Y%m%d')::INT AS date_key, day AS full_date,
       isodow(day)::INT AS day_of_week, rpad(dayname(day), 9, ' ') AS day_name,
       day(day)::INT AS day_of_month, dayofyear(day)::INT AS day_of_year,
       week(day)::INT AS week_of_year, month(day)::INT AS month,
       rpad(monthname(day), 9, ' ') AS month_name, quarter(day)::INT AS quarter,
       year(day)::INT AS year, isodow(day) > 5 AS is_weekend
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM dated)
