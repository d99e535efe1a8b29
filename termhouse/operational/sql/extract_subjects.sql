SELECT row_number() OVER (ORDER BY subject_name) AS id, subject_name AS name
FROM raw_lessons
WHERE subject_name <> ''
GROUP BY subject_name
