-- uses: link_groups, load_slots
SELECT group_name, lesson_date,
       arg_min(start_time, lesson_number) AS first_start,
       arg_max(end_time, lesson_number) AS last_end,
       count(DISTINCT lesson_number)::INT AS busy_slots,
       sum(gap)::INT AS idle_slots,
       max(gap) AS longest_gap,
       count(DISTINCT building) AS buildings
FROM (
    SELECT *,
           greatest(0, lesson_number - 1 - lag(lesson_number) OVER (
               PARTITION BY group_name, lesson_date ORDER BY lesson_number)) AS gap
    FROM link_groups JOIN load_slots USING (lesson_number)
)
GROUP BY ALL
