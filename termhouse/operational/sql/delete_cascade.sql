-- uses: load_users, load_actions, extract_subjects, load_lessons, extract_groups, link_groups
WITH gone_users AS (SELECT tg_id FROM delete_requests WHERE entity = 'user'),
     gone_subjects AS (SELECT entity_name FROM delete_requests WHERE entity = 'subject'),
     gone_groups AS (SELECT entity_name FROM delete_requests WHERE entity = 'group')
SELECT *, rows_before - rows_deleted AS rows_after
FROM (
    SELECT 'users', count(*), count(*) FILTER (tg_id IN (FROM gone_users)) FROM load_users
    UNION ALL
    SELECT 'user_actions', count(*), count(*) FILTER (tg_id IN (FROM gone_users)) FROM load_actions
    UNION ALL
    SELECT 'subjects', count(*), count(*) FILTER (name IN (FROM gone_subjects))
    FROM extract_subjects
    UNION ALL
    SELECT 'lessons', count(*), count(*) FILTER (subject_name IN (FROM gone_subjects))
    FROM load_lessons
    UNION ALL
    SELECT 'groups', count(*), count(*) FILTER (name IN (FROM gone_groups)) FROM extract_groups
    UNION ALL
    SELECT 'group_lesson', count(*), count(*) FILTER (
               subject_name IN (FROM gone_subjects) OR group_name IN (FROM gone_groups))
    FROM link_groups
) AS counts (table_name, rows_before, rows_deleted)
