-- uses: valid_lesson_rows
SELECT row_number() OVER (
           ORDER BY lesson_date, lesson_number NULLS LAST, subject_name, lesson_type NULLS LAST,
                    auditorium_id NULLS LAST) AS id,
       auditorium_id, subject_name, lesson_type, building, auditorium_number,
       lesson_number, lesson_date
FROM (SELECT DISTINCT * EXCLUDE (group_name) FROM valid_lesson_rows)
