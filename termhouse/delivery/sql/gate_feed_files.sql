-- uses: check_types
SELECT *, bad_lines = 0 AS accepted, if(bad_lines = 0, data_lines, 0) AS staged_rows
FROM (
    SELECT feed, file_name,
           count(*) FILTER (line_no > 1) AS data_lines,
           count(*) FILTER (is_bad) AS bad_lines,
           min(line_no) FILTER (is_bad) AS first_bad_line
    FROM (SELECT *, line_id IN (SELECT line_id FROM check_types) AS is_bad FROM feed_lines)
    GROUP BY ALL
)
