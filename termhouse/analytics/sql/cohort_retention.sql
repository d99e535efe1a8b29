-- uses: load_actions
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (
        SELECT tg_id, date_trunc('week', min(action_ts))::DATE AS cohort_week
        FROM load_actions
        GROUP BY tg_id
    )
)
SELECT cohort_week, ((action_ts::DATE - cohort_week) // 7)::INT AS week_offset,
       count(DISTINCT tg_id) AS active_users, cohort_size,
       count(DISTINCT tg_id) / cohort_size AS retention
FROM load_actions JOIN cohorts USING (tg_id)
GROUP BY 1, 2, 4
