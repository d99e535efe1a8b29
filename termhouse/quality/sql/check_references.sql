-- uses: load_users, extract_groups, load_rooms, load_slots
SELECT *, count(*) AS row_count
FROM (
    SELECT 'action_user', tg_id::VARCHAR, NULL FROM raw_actions ANTI JOIN load_users USING (tg_id)
    UNION ALL
    SELECT 'lesson_group', group_name, NULL
    FROM raw_lessons ANTI JOIN extract_groups ON name = group_name
    UNION ALL
    SELECT 'lesson_room', building, auditorium_number
    FROM raw_lessons ANTI JOIN load_rooms USING (building, auditorium_number)
    WHERE auditorium_number IS NOT NULL
    UNION ALL
    SELECT 'lesson_slot', lesson_number::VARCHAR, NULL
    FROM raw_lessons ANTI JOIN load_slots USING (lesson_number)
    UNION ALL
    SELECT 'lesson_date', lesson_date::VARCHAR, NULL
    FROM raw_lessons
    WHERE lesson_date NOT BETWEEN DATE '2026-05-01' AND DATE '2026-09-30'
    UNION ALL
    SELECT 'action_date', action_ts::DATE::VARCHAR, NULL
    FROM raw_actions
    WHERE action_ts::DATE NOT BETWEEN DATE '2026-05-01' AND DATE '2026-09-30'
) AS dangling (link_name, missing_value, missing_number)
WHERE missing_value IS NOT NULL
GROUP BY ALL
