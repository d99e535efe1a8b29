-- uses: load_actions
SELECT action_ts::DATE AS date, count(DISTINCT tg_id) AS dau
FROM load_actions
WHERE action_ts >= TIMESTAMP '2026-08-24'
GROUP BY 1
ORDER BY 1 DESC
