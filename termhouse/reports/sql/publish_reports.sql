-- uses: daily_active_users, weekly_active_users, monthly_active_users, top_users, command_usage
-- uses: commands_by_hour, group_week_load, free_rooms, daily_registrations, group_sizes
SELECT report_name, row_count, coalesce(total, 0)::BIGINT AS measure_total
FROM (
    SELECT 'daily_active_users', count(*), sum(dau) FROM daily_active_users
    UNION ALL SELECT 'weekly_active_users', count(*), sum(wau) FROM weekly_active_users
    UNION ALL SELECT 'monthly_active_users', count(*), sum(mau) FROM monthly_active_users
    UNION ALL SELECT 'top_users', count(*), sum(action_count) FROM top_users
    UNION ALL SELECT 'command_usage', count(*), sum(usage_count) FROM command_usage
    UNION ALL SELECT 'commands_by_hour', count(*), sum(count) FROM commands_by_hour
    UNION ALL SELECT 'group_week_load', count(*), sum(total_lessons) FROM group_week_load
    UNION ALL SELECT 'free_rooms', count(*), sum(capacity) FROM free_rooms
    UNION ALL SELECT 'daily_registrations', count(*), sum(new_users) FROM daily_registrations
    UNION ALL SELECT 'group_sizes', count(*), sum(user_count) FROM group_sizes
) AS reports (report_name, row_count, total)
