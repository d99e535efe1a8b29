SELECT table_name, unnest(names) AS column_name, total_rows,
       total_rows - unnest(filled) AS null_rows, total_rows = unnest(filled) AS passed
FROM (
    SELECT 'raw_slots', count(*), ['lesson_number', 'start_time', 'end_time'],
           [count(lesson_number), count(start_time), count(end_time)]
    FROM raw_slots
    UNION ALL
    SELECT 'raw_rooms', count(*), ['auditorium_name', 'building', 'floor_no', 'auditorium_type'],
           [count(auditorium_name), count(building), count(floor_no), count(auditorium_type)]
    FROM raw_rooms
    UNION ALL
    SELECT 'raw_users', count(*), ['tg_id', 'is_admin'], [count(tg_id), count(is_admin)]
    FROM raw_users
    UNION ALL
    SELECT 'raw_lessons', count(*), ['subject_name', 'lesson_date'],
           [count(subject_name), count(lesson_date)]
    FROM raw_lessons
    UNION ALL
    SELECT 'raw_actions', count(*), ['action_type', 'action_ts'],
           [count(action_type), count(action_ts)]
    FROM raw_actions
) AS feeds (table_name, total_rows, names, filled)
