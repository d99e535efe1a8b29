-- uses: load_actions
SELECT count(DISTINCT tg_id) AS wau FROM load_actions WHERE action_ts >= TIMESTAMP '2026-09-16'
