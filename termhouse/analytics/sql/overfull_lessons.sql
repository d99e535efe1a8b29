-- uses: calendar_lessons, load_rooms
SELECT date_key, subject_name, building, auditorium_number, lesson_number, lesson_type,
       total_students, capacity, total_students - capacity AS missing_seats
FROM calendar_lessons JOIN load_rooms USING (building, auditorium_number)
WHERE total_students > capacity
