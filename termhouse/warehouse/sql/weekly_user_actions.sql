-- uses: load_actions
SELECT strftime(date_trunc('week', action_ts), '%Y%m%d')::INT AS week_key, tg_id,
       count(*) AS actions
FROM load_actions
WHERE action_ts::DATE BETWEEN DATE '2026-05-01' AND DATE '2026-09-30'
GROUP BY ALL
