-- uses: load_users
SELECT created_at::DATE AS registration_date, count(*) AS new_users
FROM load_users
WHERE created_at >= TIMESTAMP '2026-08-24'
GROUP BY 1
ORDER BY 1 DESC
