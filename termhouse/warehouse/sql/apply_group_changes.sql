-- uses: load_users, extract_groups
WITH steps AS (
    SELECT tg_id, NULL AS seq, group_name, is_admin, created_at::DATE AS valid_from FROM load_users
    UNION ALL
    SELECT tg_id, seq, name, is_admin, change_date
    FROM group_changes
    JOIN load_users USING (tg_id)
    LEFT JOIN extract_groups ON name = new_group_name
    WHERE change_date IS NOT NULL
), moves AS (
    FROM steps
    QUALIFY seq IS NULL OR group_name IS DISTINCT FROM
        lag(group_name) OVER (PARTITION BY tg_id ORDER BY seq NULLS FIRST)
)
SELECT tg_id, (row_number() OVER in_order)::INT AS version_no, group_name, is_admin, valid_from,
       lead(valid_from) OVER in_order - 1 AS valid_to,
       lead(valid_from) OVER in_order IS NULL AS is_current
FROM moves
WINDOW in_order AS (PARTITION BY tg_id ORDER BY seq NULLS FIRST)
