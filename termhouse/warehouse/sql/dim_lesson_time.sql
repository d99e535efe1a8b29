-- uses: load_slots
SELECT lesson_number::BIGINT AS lesson_time_key, * FROM load_slots
