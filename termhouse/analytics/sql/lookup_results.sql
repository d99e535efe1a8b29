-- uses: load_actions, load_users, link_groups
WITH calls AS (
    SELECT tg_id, action_ts, group_id,
           [if(regexp_full_match(text, '\d{4}-\d\d-\d\d') AND text >= '0001',
               try_cast(text AS DATE), NULL)
            FOR text IN json_extract_string(
                metadata, ['$.search_date', '$.start_date', '$.end_date'])] AS dates
    FROM load_actions JOIN load_users USING (tg_id)
    WHERE action_type = 'API_CALL'
), ranges AS (
    SELECT tg_id, action_ts, group_id,
           coalesce(dates[1], dates[2]) AS first_date, coalesce(dates[1], dates[3]) AS last_date
    FROM calls
)
SELECT tg_id, action_ts, first_date, last_date, (first_date - action_ts::DATE)::INT AS lead_days,
       count(lesson_id) AS lessons_found
FROM ranges
LEFT JOIN link_groups AS link
       ON link.group_id = ranges.group_id AND lesson_date BETWEEN first_date AND last_date
WHERE first_date IS NOT NULL AND last_date IS NOT NULL
GROUP BY ALL
