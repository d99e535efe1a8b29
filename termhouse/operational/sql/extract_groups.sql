SELECT row_number() OVER (ORDER BY group_name) AS id, group_name AS name
FROM raw_users
WHERE group_name <> ''
GROUP BY group_name
