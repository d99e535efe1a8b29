-- uses: calendar_lessons
SELECT month_key, building, lesson_type,
       grouping(month_key) = 1 AS all_months,
       grouping(building) = 1 AS all_buildings,
       grouping(lesson_type) = 1 AS all_types,
       count(*) AS lessons,
       count(*) - count(auditorium_id) AS online_lessons,
       count(DISTINCT subject_name) AS subjects,
       sum(total_students)::BIGINT AS student_visits
FROM calendar_lessons
GROUP BY CUBE (month_key, building, lesson_type)
HAVING count(*) > 0
