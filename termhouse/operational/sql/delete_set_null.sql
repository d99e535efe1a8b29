-- uses: load_lessons
SELECT subject_name, lesson_type, building, auditorium_number, lesson_number, lesson_date,
       CASE WHEN NOT EXISTS (
                FROM delete_requests AS request
                WHERE entity = 'room' AND request.building = lesson.building
                  AND request.auditorium_number = lesson.auditorium_number)
            THEN auditorium_id END AS new_auditorium_id,
       CASE WHEN NOT EXISTS (
                FROM delete_requests AS request
                WHERE entity = 'slot' AND request.lesson_number = lesson.lesson_number)
            THEN lesson_number END AS new_lesson_number
FROM load_lessons AS lesson
