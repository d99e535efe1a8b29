SELECT table_name, lesson_number, building, auditorium_number, tg_id, action_type, action_ts,
       row_count, variants
FROM (
    SELECT 'raw_slots' AS table_name, lesson_number,
           count(*) AS row_count, count(DISTINCT raw_slots) AS variants
    FROM raw_slots WHERE lesson_number IS NOT NULL GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'raw_rooms' AS table_name, building, auditorium_number,
           count(*) AS row_count, count(DISTINCT raw_rooms) AS variants
    FROM raw_rooms WHERE building IS NOT NULL AND auditorium_number IS NOT NULL GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'raw_users' AS table_name, tg_id,
           count(*) AS row_count, count(DISTINCT raw_users) AS variants
    FROM raw_users WHERE tg_id IS NOT NULL GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'raw_actions' AS table_name, tg_id, action_type, action_ts,
           count(*) AS row_count, count(DISTINCT [command_name, metadata]) AS variants
    FROM raw_actions
    WHERE tg_id IS NOT NULL AND action_type IS NOT NULL AND action_ts IS NOT NULL
    GROUP BY ALL
)
WHERE row_count >= 2
