-- uses: extract_groups
SELECT row_number() OVER (ORDER BY tg_id) AS id,
       tg_id,
       known.id AS group_id,
       known.name AS group_name,
       is_admin,
       coalesce(created_at, TIMESTAMP '2026-09-23') AS created_at
FROM (
    SELECT *
    FROM raw_users
    WHERE tg_id IS NOT NULL AND is_admin IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tg_id
        ORDER BY is_admin DESC, nullif(group_name, '') NULLS LAST, created_at NULLS LAST) = 1
) AS account
LEFT JOIN extract_groups AS known ON known.name = account.group_name
