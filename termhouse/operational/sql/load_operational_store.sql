-- uses: row_counts, valid_room_rows, valid_lesson_rows, load_slots, load_users
SELECT table_name,
       feed_rows,
       feed_rows - passed_rows AS rejected_rows,
       row_count AS stored_rows,
       CASE WHEN table_name NOT IN ('lesson_time', 'group_lesson') THEN row_count + 1 END AS next_id
FROM (
    SELECT 'lesson_time', count(*), (SELECT count(*) FROM load_slots) FROM raw_slots
    UNION ALL
    SELECT 'auditoriums', count(*), (SELECT count(*) FROM valid_room_rows) FROM raw_rooms
    UNION ALL
    SELECT 'groups', count(*), count(*) FROM raw_users
    UNION ALL
    SELECT 'users', count(*), count(tg_id) FILTER (is_admin IS NOT NULL) FROM raw_users
    UNION ALL
    SELECT 'subjects', count(*), count(nullif(subject_name, '')) FROM raw_lessons
    UNION ALL
    SELECT 'lessons', count(*), (SELECT count(*) FROM valid_lesson_rows) FROM raw_lessons
    UNION ALL
    SELECT 'group_lesson', count(*), count(*) FROM raw_lessons
    UNION ALL
    SELECT 'user_actions', count(*),
           count(*) FILTER (id IS NULL OR action_type IS NOT NULL AND action_ts IS NOT NULL)
    FROM raw_actions LEFT JOIN load_users USING (tg_id)
) AS feeds (table_name, feed_rows, passed_rows)
JOIN row_counts USING (table_name)
