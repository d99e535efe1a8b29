-- uses: load_actions
SELECT command_name, count(*) AS usage_count, count(DISTINCT tg_id) AS unique_users
FROM load_actions
WHERE action_type = 'COMMAND' AND action_ts >= TIMESTAMP '2026-09-16'
GROUP BY ALL
ORDER BY usage_count DESC, command_name NULLS FIRST
