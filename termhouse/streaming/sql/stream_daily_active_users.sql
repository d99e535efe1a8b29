-- uses: load_actions
SELECT action_ts::DATE AS activity_date, count(DISTINCT tg_id) AS dau, count(*) AS actions
FROM load_actions
GROUP BY 1
