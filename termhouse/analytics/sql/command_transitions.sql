-- uses: load_actions
WITH steps AS (
    SELECT tg_id, command_name AS from_command, lead(command_name) OVER in_order AS to_command
    FROM load_actions
    WHERE action_type = 'COMMAND'
    WINDOW in_order AS (PARTITION BY tg_id ORDER BY action_ts)
    QUALIFY lead(action_ts) OVER in_order <= action_ts + INTERVAL 30 MINUTE
)
SELECT from_command, to_command, count(*) AS transitions, count(DISTINCT tg_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_command) AS share
FROM steps
GROUP BY from_command, to_command
