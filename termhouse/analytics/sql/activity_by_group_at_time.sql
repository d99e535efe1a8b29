-- uses: load_actions, apply_group_changes
WITH days AS (SELECT tg_id, action_ts::DATE AS day, count(*) AS n FROM load_actions GROUP BY ALL),
credited AS (
    SELECT days.*, version.group_name
    FROM days
    LEFT JOIN apply_group_changes AS version
           ON version.tg_id = days.tg_id
          AND day BETWEEN valid_from AND coalesce(valid_to, DATE 'infinity')
    QUALIFY row_number() OVER (PARTITION BY days.tg_id, day ORDER BY version_no DESC) = 1
)
SELECT date_trunc('week', day)::DATE AS week_start, credited.group_name,
       sum(n)::BIGINT AS actions,
       count(DISTINCT tg_id) AS active_users,
       sum(if(credited.group_name IS DISTINCT FROM latest.group_name, n, 0))::BIGINT
           AS moved_actions
FROM credited JOIN apply_group_changes AS latest USING (tg_id)
WHERE is_current
GROUP BY 1, 2
