SELECT *
FROM raw_rooms
WHERE auditorium_name IS NOT NULL
  AND building IS NOT NULL
  AND floor_no >= 1
  AND coalesce(capacity, 1) >= 1
  AND auditorium_type IN ('CLASSROOM', 'LECTURE_HALL', 'COMPUTER_LAB', 'LABORATORY',
                          'SEMINAR_ROOM', 'SPORTS_HALL', 'GYM', 'CONFERENCE_ROOM')
