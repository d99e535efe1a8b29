-- uses: link_groups
SELECT group_name, strftime(lesson_date, '%Y%m%d')::INT AS date_key,
       subject_name, building, auditorium_number, lesson_number, lesson_type
FROM link_groups
WHERE lesson_date BETWEEN DATE '2026-05-01' AND DATE '2026-09-30'
