-- uses: load_users
SELECT id AS user_key, id AS user_id, tg_id, group_name, is_admin,
       created_at::DATE AS valid_from, NULL::DATE AS valid_to, true AS is_current
FROM load_users
