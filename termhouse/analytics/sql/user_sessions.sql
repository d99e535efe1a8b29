-- uses: load_actions
WITH marked AS (
    SELECT *,
           if(lag(action_ts) OVER (PARTITION BY tg_id ORDER BY action_ts)
              >= action_ts - INTERVAL 30 MINUTE, 0, 1) AS opens
    FROM load_actions
), numbered AS (
    SELECT *, (sum(opens) OVER (PARTITION BY tg_id ORDER BY action_ts))::BIGINT AS session_no
    FROM marked
)
SELECT tg_id, session_no, min(action_ts) AS started_at, max(action_ts) AS ended_at,
       count(*) AS actions,
       count(*) FILTER (action_type = 'COMMAND') AS commands,
       count(*) FILTER (action_type = 'API_CALL') AS api_calls
FROM numbered
GROUP BY ALL
