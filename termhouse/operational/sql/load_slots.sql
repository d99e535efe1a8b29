SELECT DISTINCT ON (lesson_number) lesson_number, start_time, end_time
FROM raw_slots
WHERE lesson_number BETWEEN 1 AND 7
  AND regexp_full_match(start_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
  AND regexp_full_match(end_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
  AND start_time < end_time
ORDER BY lesson_number, start_time, end_time
