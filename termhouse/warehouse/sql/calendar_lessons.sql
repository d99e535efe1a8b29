-- uses: load_lessons, link_groups, load_users
SELECT lesson.*,
       strftime(lesson.lesson_date, '%Y%m%d')::INT AS date_key,
       strftime(lesson.lesson_date, '%Y%m01')::INT AS month_key,
       count(DISTINCT link.group_id) AS total_groups,
       count(DISTINCT student.tg_id) AS total_students
FROM load_lessons AS lesson
LEFT JOIN link_groups AS link ON link.lesson_id = lesson.id
LEFT JOIN load_users AS student ON student.group_id = link.group_id
WHERE lesson.lesson_number IS NOT NULL
  AND lesson.lesson_date BETWEEN DATE '2026-05-01' AND DATE '2026-09-30'
GROUP BY ALL
