-- uses: calendar_lessons, link_groups
SELECT month_key, subject_name,
       count(*) FILTER (copy = 1) AS total_lessons,
       count(DISTINCT group_id) AS total_groups,
       sum(total_students)::BIGINT AS total_students,
       (sum(total_students) FILTER (copy = 1))::BIGINT AS total_students_corrected,
       count(DISTINCT auditorium_id) AS unique_auditoriums
FROM (
    SELECT *, row_number() OVER (PARTITION BY id) AS copy
    FROM calendar_lessons
    LEFT JOIN (SELECT lesson_id AS id, group_id FROM link_groups) USING (id)
)
GROUP BY month_key, subject_name
