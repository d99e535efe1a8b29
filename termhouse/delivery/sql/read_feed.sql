-- uses: split_lines, check_types
WITH sound AS (FROM split_lines ANTI JOIN check_types USING (line_id))
SELECT feed, try_cast(texts[1] AS INT) AS lesson_number, texts[2] AS start_time,
       texts[3] AS end_time
FROM sound WHERE feed = 'slots'
UNION ALL BY NAME
SELECT feed, texts[1] AS auditorium_name, texts[2] AS auditorium_number, texts[3] AS building,
       try_cast(texts[4] AS INT) AS floor_no, try_cast(texts[5] AS INT) AS capacity,
       texts[6] AS auditorium_type
FROM sound WHERE feed = 'rooms'
UNION ALL BY NAME
SELECT feed, try_cast(texts[1] AS BIGINT) AS tg_id, texts[2] AS group_name,
       lower(texts[3]) IN ('true', 't', 'yes', 'y', 'on', '1') AS is_admin
FROM sound WHERE feed = 'users'
UNION ALL BY NAME
SELECT feed, texts[1] AS group_name, texts[2] AS subject_name, texts[3] AS lesson_type,
       texts[4] AS building, texts[5] AS auditorium_number,
       try_cast(texts[6] AS INT) AS lesson_number, try_cast(texts[7] AS DATE) AS lesson_date
FROM sound WHERE feed = 'lessons'
UNION ALL BY NAME
SELECT feed, try_cast(texts[1] AS BIGINT) AS tg_id, texts[2] AS action_type,
       texts[3] AS command_name, try_cast(texts[4] AS TIMESTAMP) AS action_ts, texts[5] AS metadata
FROM sound WHERE feed = 'actions'
