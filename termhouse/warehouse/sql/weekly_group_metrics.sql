-- uses: calendar_lessons, link_groups, weekly_user_actions, load_users
WITH taught AS (
    SELECT strftime(date_trunc('week', lesson_date), '%Y%m%d')::INT AS week_key, group_name,
           count(*) AS total_lessons,
           count(*) FILTER (lesson_type = 'LECTURE') AS total_lectures,
           count(*) FILTER (lesson_type = 'PRACTICE') AS total_practices,
           count(*) FILTER (lesson_type = 'LAB') AS total_labs,
           count(*) FILTER (lesson_type = 'SEMINAR') AS total_seminars,
           count(DISTINCT subject_name) AS unique_subjects,
           count(DISTINCT auditorium_id) AS unique_auditoriums,
           -- Hundredths in whole numbers, so that halves round up exactly.
           (((200 * sum(total_students) + count(*)) // (2 * count(*)))::BIGINT * 0.01)
               ::DECIMAL(10, 2) AS avg_students_per_lesson
    FROM calendar_lessons
    JOIN (SELECT lesson_id AS id, group_name FROM link_groups) USING (id)
    GROUP BY 1, 2
), active AS (
    SELECT week_key, group_name, count(*) AS users, sum(actions)::BIGINT AS actions
    FROM weekly_user_actions JOIN load_users USING (tg_id)
    GROUP BY ALL
)
SELECT taught.*,
       coalesce(users, 0) AS active_users,
       coalesce(actions, 0) * total_lessons AS total_user_actions,
       coalesce(actions, 0) AS total_user_actions_corrected
FROM taught LEFT JOIN active USING (week_key, group_name)
