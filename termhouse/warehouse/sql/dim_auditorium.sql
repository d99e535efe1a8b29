-- uses: load_rooms
SELECT id AS auditorium_key, id AS auditorium_id, * EXCLUDE (id) FROM load_rooms
