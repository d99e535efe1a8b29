-- uses: extract_groups, load_users
WITH all_groups AS (
    SELECT * FROM extract_groups
    UNION ALL
    SELECT (SELECT count(*) FROM extract_groups) + row_number() OVER (ORDER BY group_name),
           group_name
    FROM user_signups
    WHERE group_name <> '' AND group_name NOT IN (SELECT name FROM extract_groups)
    GROUP BY group_name
), newcomers AS (
    SELECT tg_id, min(nullif(group_name, '')) AS name
    FROM user_signups
    WHERE tg_id IS NOT NULL AND tg_id NOT IN (SELECT tg_id FROM load_users)
    GROUP BY tg_id
)
SELECT *, false AS is_new FROM load_users
UNION ALL
SELECT (SELECT count(*) FROM load_users) + row_number() OVER (ORDER BY tg_id),
       tg_id, all_groups.id, name, false, TIMESTAMP '2026-09-24', true
FROM newcomers LEFT JOIN all_groups USING (name)
