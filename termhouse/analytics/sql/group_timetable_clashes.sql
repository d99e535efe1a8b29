-- uses: link_groups, load_users
SELECT *, (SELECT count(*) FROM load_users WHERE group_name = clash.group_name) AS affected_students
FROM (
    SELECT group_name, lesson_date, lesson_number,
           count(*) AS lessons,
           count(DISTINCT subject_name) AS subjects,
           count(DISTINCT [building, auditorium_number]) FILTER (building IS NOT NULL) AS rooms
    FROM link_groups
    GROUP BY ALL
    HAVING lessons >= 2
) AS clash
