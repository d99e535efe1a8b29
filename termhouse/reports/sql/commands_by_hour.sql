-- uses: load_actions
SELECT hour(action_ts)::INT AS hour, command_name, count(*) AS count
FROM load_actions
WHERE action_type = 'COMMAND' AND action_ts >= TIMESTAMP '2026-09-16'
GROUP BY ALL
ORDER BY 1, 3 DESC, 2 NULLS FIRST
