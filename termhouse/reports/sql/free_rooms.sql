-- uses: load_rooms, load_lessons
SELECT * EXCLUDE (id)
FROM load_rooms AS room
WHERE NOT EXISTS (
    FROM load_lessons
    WHERE auditorium_id = room.id AND lesson_date = DATE '2026-09-23' AND lesson_number = 3)
ORDER BY building, floor_no, auditorium_number NULLS FIRST
