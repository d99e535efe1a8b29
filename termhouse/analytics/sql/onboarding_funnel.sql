-- uses: load_actions
WITH starts AS (
    SELECT tg_id, min(action_ts) AS started
    FROM load_actions
    WHERE action_type = 'REGISTRATION'
    GROUP BY tg_id
), first_week AS (
    FROM load_actions JOIN starts USING (tg_id)
    WHERE action_ts BETWEEN started AND started + INTERVAL 168 HOUR
), chose AS (
    SELECT *, min(if(action_type = 'GROUP_CHANGE', action_ts, NULL))
                  OVER (PARTITION BY tg_id) AS chose_at
    FROM first_week
), sent AS (
    SELECT *, min(if(action_type = 'COMMAND' AND action_ts >= chose_at, action_ts, NULL))
                  OVER (PARTITION BY tg_id) AS sent_at
    FROM chose
)
SELECT date_trunc('week', started)::DATE AS week_start,
       count(DISTINCT tg_id) AS registered,
       count(DISTINCT tg_id) FILTER (chose_at IS NOT NULL) AS chose_group,
       count(DISTINCT tg_id) FILTER (sent_at IS NOT NULL) AS sent_command,
       count(DISTINCT tg_id) FILTER (action_type = 'API_CALL' AND action_ts >= sent_at)
           AS called_api
FROM sent
GROUP BY 1
