-- uses: load_rooms, load_slots
SELECT feed.group_name, feed.subject_name, feed.lesson_type,
       room.id AS auditorium_id, room.building, room.auditorium_number,
       feed.lesson_number, feed.lesson_date
FROM raw_lessons AS feed
LEFT JOIN load_rooms AS room
       ON room.building = feed.building AND room.auditorium_number = feed.auditorium_number
WHERE feed.subject_name <> ''
  AND feed.lesson_date IS NOT NULL
  AND (feed.lesson_number IS NULL OR feed.lesson_number IN (SELECT lesson_number FROM load_slots))
  AND coalesce(feed.lesson_type, 'UNKNOWN')
      IN ('UNKNOWN', 'LECTURE', 'PRACTICE', 'SEMINAR', 'LAB', 'EXAM')
