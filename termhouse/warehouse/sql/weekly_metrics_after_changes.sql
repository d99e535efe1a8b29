-- uses: weekly_group_metrics, weekly_user_actions, apply_group_changes
SELECT week_key, group_name, total_lessons,
       coalesce(users, 0) AS active_users,
       coalesce(actions, 0) * total_lessons AS total_user_actions,
       coalesce(actions, 0) AS total_user_actions_corrected,
       coalesce(actions, 0) - earlier.total_user_actions_corrected AS actions_delta
FROM weekly_group_metrics AS earlier
LEFT JOIN (
    SELECT week_key, group_name, count(*) AS users, sum(actions)::BIGINT AS actions
    FROM weekly_user_actions JOIN apply_group_changes USING (tg_id)
    WHERE is_current
    GROUP BY ALL
) USING (week_key, group_name)
