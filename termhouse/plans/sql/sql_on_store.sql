-- uses: link_groups, dim_group, dim_lesson_time, fact_user_actions
WITH taught AS (
    SELECT DISTINCT enrollment_year, isodow(lesson_date) AS weekday, lesson_id,
           date_diff('second', start_time::TIME, end_time::TIME) AS length
    FROM link_groups JOIN dim_group USING (group_name) JOIN dim_lesson_time USING (lesson_number)
    WHERE lesson_date BETWEEN DATE '2026-05-01' AND DATE '2026-09-30'
), used AS (
    SELECT enrollment_year, isodow(strptime(date_key::TEXT, '%Y%m%d')) AS weekday,
           tg_id, total_actions
    FROM fact_user_actions LEFT JOIN dim_group USING (group_name)
)
SELECT enrollment_year, weekday::INT AS day_of_week, count(lesson_id) AS lessons,
       coalesce(sum(length), 0)::BIGINT AS teaching_seconds, count(DISTINCT tg_id) AS active_users,
       coalesce(sum(total_actions), 0)::BIGINT AS actions
FROM (FROM taught UNION ALL BY NAME FROM used)
GROUP BY ALL
