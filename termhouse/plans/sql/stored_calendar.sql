-- uses: calendar_lessons, fact_user_actions
WITH days AS (
    SELECT strftime(day, '%Y%m%d')::INT AS date_key, day::DATE AS day
    FROM generate_series(DATE '2026-05-01', DATE '2026-09-30', INTERVAL 1 DAY) AS series (day)
)
SELECT date_key, day AS full_date,
       isodow(day)::INT AS day_of_week, rpad(dayname(day), 9, ' ') AS day_name,
       day(day)::INT AS day_of_month, dayofyear(day)::INT AS day_of_year,
       week(day)::INT AS week_of_year, month(day)::INT AS month,
       rpad(monthname(day), 9, ' ') AS month_name, quarter(day)::INT AS quarter,
       year(day)::INT AS year, isodow(day) > 5 AS is_weekend,
       coalesce(held, 0) AS lessons, coalesce(sent, 0)::BIGINT AS actions
FROM days
LEFT JOIN (SELECT date_key, count(*) AS held FROM calendar_lessons GROUP BY ALL) USING (date_key)
LEFT JOIN (SELECT date_key, sum(total_actions) AS sent FROM fact_user_actions GROUP BY ALL)
    USING (date_key)
