-- uses: load_actions, load_users
SELECT tg_id, group_name, count(*) AS action_count, count(DISTINCT action_ts::DATE) AS active_days
FROM load_actions JOIN load_users USING (tg_id)
WHERE action_ts >= TIMESTAMP '2026-08-24'
GROUP BY ALL
ORDER BY action_count DESC, tg_id
LIMIT 10
