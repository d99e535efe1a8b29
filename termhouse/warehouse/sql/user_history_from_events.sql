-- uses: load_users, load_actions, extract_groups
WITH steps AS (
    SELECT tg_id, NULL AS action_ts, group_name, is_admin, created_at::DATE AS valid_from
    FROM load_users
    UNION ALL
    SELECT tg_id, action_ts, name, is_admin, action_ts::DATE
    FROM load_actions
    JOIN load_users USING (tg_id)
    LEFT JOIN extract_groups ON name = json_extract_string(metadata, '$.group_name')
    WHERE action_type = 'GROUP_CHANGE' AND json_type(metadata, '$.group_name') = 'VARCHAR'
), moves AS (
    FROM steps
    QUALIFY action_ts IS NULL OR group_name IS DISTINCT FROM
        lag(group_name) OVER (PARTITION BY tg_id ORDER BY action_ts NULLS FIRST)
)
SELECT tg_id, (row_number() OVER in_order)::INT AS version_no, group_name, is_admin, valid_from,
       lead(valid_from) OVER in_order - 1 AS valid_to,
       lead(valid_from) OVER in_order IS NULL AS is_current
FROM moves
WINDOW in_order AS (PARTITION BY tg_id ORDER BY action_ts NULLS FIRST)
