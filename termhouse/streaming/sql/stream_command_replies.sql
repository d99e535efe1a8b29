-- uses: load_actions
SELECT *, epoch_us(reply_ts) - epoch_us(command_ts) AS latency_micros
FROM (
    SELECT command.tg_id, command.action_ts AS command_ts,
           if(reply.action_ts <= command.action_ts + INTERVAL 5 SECOND, reply.action_ts, NULL)
               AS reply_ts
    FROM (FROM load_actions WHERE action_type = 'COMMAND') AS command
    ASOF LEFT JOIN (FROM load_actions WHERE action_type = 'API_CALL') AS reply
         ON reply.tg_id = command.tg_id AND command.action_ts <= reply.action_ts
)
