-- uses: calendar_lessons
SELECT date_key, subject_name, building, auditorium_number, lesson_number, lesson_type,
       total_groups, total_students, auditorium_id IS NULL AS is_online
FROM calendar_lessons
