-- uses: valid_lesson_rows, load_lessons, extract_groups
SELECT DISTINCT known.id AS group_id, lesson.id AS lesson_id, feed.* EXCLUDE (auditorium_id)
FROM valid_lesson_rows AS feed
JOIN extract_groups AS known ON known.name = feed.group_name
JOIN load_lessons AS lesson USING (subject_name, lesson_type, lesson_number, lesson_date)
WHERE coalesce(lesson.auditorium_id, 0) = coalesce(feed.auditorium_id, 0)
