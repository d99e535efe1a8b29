-- uses: load_users
SELECT coalesce(any_value(group_name), 'No Group') AS group_name, count(*) AS user_count
FROM load_users
GROUP BY group_id
ORDER BY 2 DESC, 1
