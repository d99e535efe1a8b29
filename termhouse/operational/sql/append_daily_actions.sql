-- uses: load_users
WITH judged AS (
    SELECT export_date, action_ts,
           id IS NOT NULL AND action_type IS NOT NULL AND action_ts IS NOT NULL AS usable,
           row_number() OVER (
               PARTITION BY tg_id, action_type, action_ts ORDER BY export_date) = 1 AS is_first
    FROM raw_actions LEFT JOIN load_users USING (tg_id)
), exports AS (
    SELECT export_date,
           count(*) AS delivered,
           count(*) FILTER (NOT usable) AS unusable,
           count(*) FILTER (usable AND is_first) AS inserted,
           count(*) FILTER (usable AND NOT is_first) AS skipped,
           count(*) FILTER (usable AND is_first AND action_ts::DATE < export_date) AS late
    FROM judged
    GROUP BY export_date
)
SELECT *, (sum(inserted) OVER (ORDER BY export_date))::BIGINT AS stored_total FROM exports
