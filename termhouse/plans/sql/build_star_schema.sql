-- uses: dim_group, dim_subject, dim_auditorium, dim_lesson_time, dim_user, calendar_lessons
-- uses: bridge_without_keys, fact_user_actions, weekly_group_metrics, monthly_subject_metrics
-- uses: load_lessons, load_actions
SELECT table_name, row_count, total::BIGINT AS control_total, outside::BIGINT AS outside_calendar
FROM (
    SELECT 'dim_date', DATE '2026-09-30' - DATE '2026-05-01' + 1, NULL, 0
    UNION ALL SELECT 'dim_group', count(*), NULL, 0 FROM dim_group
    UNION ALL SELECT 'dim_subject', count(*), NULL, 0 FROM dim_subject
    UNION ALL SELECT 'dim_auditorium', count(*), NULL, 0 FROM dim_auditorium
    UNION ALL SELECT 'dim_lesson_time', count(*), NULL, 0 FROM dim_lesson_time
    UNION ALL SELECT 'dim_user', count(*), NULL, 0 FROM dim_user
    UNION ALL SELECT 'bridge_group_lesson', count(*), NULL, 0 FROM bridge_without_keys
    UNION ALL
    SELECT 'fact_lessons', count(*), coalesce(sum(total_students), 0),
           (SELECT count(lesson_number) FROM load_lessons) - count(*)
    FROM calendar_lessons
    UNION ALL
    SELECT 'fact_user_actions', count(*), coalesce(sum(total_actions), 0),
           (SELECT count(*) FROM load_actions) - coalesce(sum(total_actions), 0)
    FROM fact_user_actions
    UNION ALL
    SELECT 'agg_weekly_group_metrics', count(*), coalesce(sum(total_lessons), 0), 0
    FROM weekly_group_metrics
    UNION ALL
    SELECT 'agg_monthly_subject_metrics', count(*), coalesce(sum(total_lessons), 0), 0
    FROM monthly_subject_metrics
) AS counts (table_name, row_count, total, outside)
