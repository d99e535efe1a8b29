-- uses: load_rooms, load_slots, calendar_lessons
WITH offered AS (
    SELECT id AS auditorium_id, building, auditorium_number, capacity,
           unnest([20260501, 20260601, 20260701, 20260801, 20260901]) AS month_key,
           unnest([31, 30, 31, 31, 30]) * (SELECT count(*) FROM load_slots) AS slots
    FROM load_rooms
), used AS (
    SELECT month_key, offered.building, offered.auditorium_number, slots,
           count(id) AS lessons,
           count(DISTINCT 10 * date_key + lesson_number) AS used_slots,
           avg(total_students / capacity) AS seat_share
    FROM offered LEFT JOIN calendar_lessons USING (auditorium_id, month_key)
    GROUP BY ALL
)
SELECT month_key, building, auditorium_number, lessons, used_slots,
       if(used_slots = 0, 0, used_slots / slots) AS time_share, seat_share
FROM used
