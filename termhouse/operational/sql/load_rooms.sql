-- uses: valid_room_rows
SELECT row_number() OVER (ORDER BY building, auditorium_number NULLS LAST) AS id, *
FROM (
    SELECT *
    FROM valid_room_rows
    QUALIFY row_number() OVER (
        PARTITION BY building, auditorium_number
        ORDER BY auditorium_name, floor_no, capacity NULLS LAST, auditorium_type) = 1
)
