-- uses: activity_by_delivery, fact_user_actions
WITH backlog AS (SELECT * EXCLUDE (is_backlog) FROM activity_by_delivery WHERE is_backlog)
SELECT changed.*,
       if(backlog.total_actions IS NULL, 'inserted', 'updated') AS change_type,
       backlog.total_actions AS previous_total_actions
FROM (FROM fact_user_actions EXCEPT FROM backlog) AS changed
LEFT JOIN backlog USING (date_key, tg_id, action_type)
