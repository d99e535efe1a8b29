-- uses: load_slots, load_rooms, extract_groups, load_users
-- uses: extract_subjects, load_lessons, link_groups, load_actions
SELECT *, table_name || ': ' || row_count AS line
FROM (
    SELECT 'lesson_time', count(*) FROM load_slots
    UNION ALL SELECT 'auditoriums', count(*) FROM load_rooms
    UNION ALL SELECT 'groups', count(*) FROM extract_groups
    UNION ALL SELECT 'users', count(*) FROM load_users
    UNION ALL SELECT 'subjects', count(*) FROM extract_subjects
    UNION ALL SELECT 'lessons', count(*) FROM load_lessons
    UNION ALL SELECT 'group_lesson', count(*) FROM link_groups
    UNION ALL SELECT 'user_actions', count(*) FROM load_actions
) AS counts (table_name, row_count)
