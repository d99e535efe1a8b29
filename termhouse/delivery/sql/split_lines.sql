-- The data lines, with the text of their fields; null for a line of the wrong shape.
WITH quoted AS (
    SELECT *,
           regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",\r\n]*))+') AS is_record,
           regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1) AS fields,
           CASE feed WHEN 'slots' THEN 3 WHEN 'rooms' THEN 6 WHEN 'users' THEN 3
                     WHEN 'lessons' THEN 7 WHEN 'actions' THEN 5 END AS width
    FROM feed_lines
    WHERE line_no > 1
)
SELECT line_id, feed,
       CASE WHEN is_record AND len(fields) = width THEN
           [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), nullif(field, ''))
            FOR field IN fields]
       END AS texts
FROM quoted
