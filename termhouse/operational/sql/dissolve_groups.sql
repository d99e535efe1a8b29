-- uses: load_users
SELECT tg_id, group_name AS old_group_name, if(cleared, NULL, group_id) AS group_id, cleared
FROM (
    SELECT *,
           EXISTS (FROM delete_requests WHERE entity = 'group' AND entity_name = group_name)
               AS cleared
    FROM load_users
)
