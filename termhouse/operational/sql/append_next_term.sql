-- uses: load_lessons
WITH named AS (
    SELECT subject_name AS name, count(*) FILTER (lesson_date < DATE '2026-09-01') = 0 AS is_new
    FROM raw_lessons
    WHERE subject_name <> ''
    GROUP BY subject_name
)
SELECT row_number() OVER (ORDER BY is_new, name) AS id, name, is_new,
       count(*) FILTER (lesson_date < DATE '2026-09-01') AS lessons_before,
       count(*) FILTER (lesson_date >= DATE '2026-09-01') AS lessons_added
FROM named LEFT JOIN load_lessons ON subject_name = name
GROUP BY name, is_new
