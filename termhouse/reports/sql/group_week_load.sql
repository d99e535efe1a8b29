-- uses: link_groups
SELECT group_name,
       count(*) AS total_lessons,
       count(*) FILTER (lesson_type = 'LECTURE') AS lectures,
       count(*) FILTER (lesson_type = 'PRACTICE') AS practices,
       count(*) FILTER (lesson_type = 'LAB') AS labs
FROM link_groups
WHERE lesson_date BETWEEN DATE '2026-09-21' AND DATE '2026-09-27'
GROUP BY ALL
ORDER BY total_lessons DESC, group_name
