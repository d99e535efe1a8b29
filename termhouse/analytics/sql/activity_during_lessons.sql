-- uses: load_actions, load_users, link_groups, load_slots
SELECT group_name, count(*) AS commands, count(*) FILTER (during) AS in_class,
       avg(during::INT) AS in_class_share
FROM (
    SELECT sender.group_name,
           EXISTS (
               FROM link_groups AS link JOIN load_slots USING (lesson_number)
               WHERE link.group_id = sender.group_id AND lesson_date = action_ts::DATE
                 AND start_time::TIME <= action_ts::TIME AND action_ts::TIME < end_time::TIME
           ) AS during
    FROM load_actions JOIN load_users AS sender USING (tg_id)
    WHERE action_type = 'COMMAND' AND sender.group_id IS NOT NULL
)
GROUP BY group_name
