SELECT 'groups_name_not_empty' AS rule_name, count(*) AS checked_rows,
       count(*) FILTER (group_name = '') AS failed_rows
FROM raw_users
UNION ALL
SELECT 'subjects_name_not_empty', count(*), count(*) FILTER (subject_name = '') FROM raw_lessons
UNION ALL
SELECT 'auditoriums_floor_positive', count(*), count(*) FILTER (floor_no < 1) FROM raw_rooms
UNION ALL
SELECT 'auditoriums_capacity_positive', count(*), count(*) FILTER (capacity < 1) FROM raw_rooms
UNION ALL
SELECT 'lesson_number_check', count(*), count(*) FILTER (lesson_number < 1 OR lesson_number > 7)
FROM raw_slots
UNION ALL
SELECT 'time_order_check', count(*), count(*) FILTER (start_time >= end_time) FROM raw_slots
