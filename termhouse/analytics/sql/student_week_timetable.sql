-- uses: link_groups, load_slots, load_users
SELECT tg_id, lesson_date, lesson_number,
       lesson_date + start_time::TIME AS starts_at, lesson_date + end_time::TIME AS ends_at,
       subject_name, lesson_type, building, auditorium_number,
       count(*) OVER (PARTITION BY tg_id, lesson_date, lesson_number) AS lessons
FROM load_users JOIN link_groups USING (group_id) JOIN load_slots USING (lesson_number)
WHERE lesson_date BETWEEN DATE '2026-09-21' AND DATE '2026-09-27'
QUALIFY row_number() OVER (
    PARTITION BY tg_id, lesson_date, lesson_number
    ORDER BY subject_name, lesson_type, building NULLS LAST, auditorium_number NULLS LAST) = 1
