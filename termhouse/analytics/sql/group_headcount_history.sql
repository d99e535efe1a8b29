-- uses: apply_group_changes
WITH mondays AS (SELECT DATE '2026-04-27' + 7 * unnest(range(23))::INT AS day),
belonging AS (
    SELECT day, tg_id, group_name
    FROM mondays
    JOIN apply_group_changes ON day BETWEEN valid_from AND coalesce(valid_to, DATE 'infinity')
    QUALIFY row_number() OVER (PARTITION BY day, tg_id ORDER BY version_no DESC) = 1
)
SELECT day AS snapshot_date, group_name,
       count(is_in) AS members,
       count(*) FILTER (was_in IS NULL) AS arrivals,
       count(*) FILTER (is_in IS NULL) AS departures
FROM (SELECT *, true AS is_in FROM belonging)
FULL JOIN (SELECT day + 7 AS day, tg_id, group_name, true AS was_in FROM belonging)
    USING (day, tg_id, group_name)
WHERE group_name IS NOT NULL AND day BETWEEN DATE '2026-05-04' AND DATE '2026-09-28'
GROUP BY ALL
