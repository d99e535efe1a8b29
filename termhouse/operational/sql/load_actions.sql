-- uses: load_users
SELECT row_number() OVER (ORDER BY user_id, action_type, action_ts) AS id,
       user_id, tg_id, action_type, command_name, action_ts,
       -- json_valid also takes trailing commas, NaN and Infinity.
       CASE WHEN json_valid(metadata) AND NOT regexp_matches(
                regexp_replace(metadata, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
            THEN metadata END AS metadata
FROM (
    SELECT account.id AS user_id, feed.*
    FROM raw_actions AS feed
    JOIN load_users AS account USING (tg_id)
    WHERE action_type IS NOT NULL AND action_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tg_id, action_type, action_ts
        ORDER BY command_name NULLS LAST, metadata NULLS LAST) = 1
)
