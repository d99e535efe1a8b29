-- uses: load_users
-- The daily activity fact as it stands after the backlog, and after all exports.
WITH events AS (
    SELECT is_backlog, tg_id, group_name, action_type, action_ts, min(command_name) AS command_name
    FROM (
        SELECT false AS is_backlog, * FROM raw_actions
        UNION ALL
        SELECT true, * FROM raw_actions WHERE export_date <= DATE '2026-09-16'
    )
    JOIN load_users USING (tg_id)
    WHERE action_type IS NOT NULL
      AND action_ts::DATE BETWEEN DATE '2026-05-01' AND DATE '2026-09-30'
    GROUP BY ALL
)
SELECT is_backlog, strftime(action_ts, '%Y%m%d')::INT AS date_key, tg_id, group_name, action_type,
       count(*) AS total_actions,
       count(*) FILTER (action_type = 'COMMAND') AS total_commands,
       count(*) FILTER (action_type = 'API_CALL') AS total_api_calls,
       count(DISTINCT command_name) FILTER (action_type = 'COMMAND') AS unique_commands_used,
       floor((max(epoch_us(action_ts)) - min(epoch_us(action_ts))) / 6e7 + 0.5)::INT
           AS session_duration_minutes
FROM events
GROUP BY ALL
