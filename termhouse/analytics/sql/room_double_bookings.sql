-- uses: load_lessons, link_groups
SELECT building, auditorium_number, lesson_date, lesson_number,
       count(DISTINCT id) AS lessons,
       count(DISTINCT subject_name) AS subjects,
       count(DISTINCT group_id) AS affected_groups
FROM load_lessons LEFT JOIN (SELECT lesson_id AS id, group_id FROM link_groups) USING (id)
WHERE auditorium_id IS NOT NULL AND lesson_number IS NOT NULL
GROUP BY ALL
HAVING lessons >= 2
