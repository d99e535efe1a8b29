-- uses: load_actions
SELECT count(DISTINCT tg_id) AS mau FROM load_actions WHERE action_ts >= TIMESTAMP '2026-08-24'
