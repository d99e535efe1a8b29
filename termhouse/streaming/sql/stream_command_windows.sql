-- uses: load_users
WITH command_uses AS (
    SELECT DISTINCT tg_id, action_ts, command_name,
           time_bucket(INTERVAL 30 MINUTE, action_ts) AS half_hour
    FROM raw_actions SEMI JOIN load_users USING (tg_id)
    WHERE action_type = 'COMMAND' AND action_ts IS NOT NULL
)
SELECT window_start, command_name, count(*) AS usage_count
FROM (
    SELECT unnest([half_hour, half_hour - INTERVAL 30 MINUTE]) AS window_start, command_name
    FROM command_uses
)
GROUP BY ALL
