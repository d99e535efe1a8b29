-- uses: load_actions
SELECT *, dau / nullif(mau, 0) AS stickiness
FROM (
    SELECT report_date,
           count(DISTINCT tg_id) FILTER (day = report_date) AS dau,
           count(DISTINCT tg_id) FILTER (day >= report_date - 7) AS wau,
           count(DISTINCT tg_id) AS mau
    FROM (SELECT DATE '2026-05-01' + unnest(range(153))::INT AS report_date)
    LEFT JOIN (SELECT DISTINCT tg_id, action_ts::DATE AS day FROM load_actions)
           ON day BETWEEN report_date - 30 AND report_date
    GROUP BY report_date
)
