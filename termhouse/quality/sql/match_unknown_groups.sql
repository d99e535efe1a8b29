-- uses: extract_groups
-- DuckDB's levenshtein counts bytes, so one edit is spelt out here on code points.
WITH strangers AS (
    SELECT group_name, count(*) AS feed_rows,
           translate(regexp_replace(group_name, '^ +| +$', '', 'g'),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS a
    FROM raw_lessons
    WHERE group_name <> '' AND group_name NOT IN (SELECT name FROM extract_groups)
    GROUP BY group_name
), known AS (
    SELECT name,
           translate(regexp_replace(name, '^ +| +$', '', 'g'),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS b
    FROM extract_groups
), nearest AS (
    SELECT group_name, name, (a <> b)::INT AS distance
    FROM strangers JOIN known ON abs(length(a) - length(b)) <= 1
    WHERE list_bool_or([
        left(a, i) = left(b, i) AND (
            substr(a, i + 2) IN (substr(b, i + 1), substr(b, i + 2))
            OR substr(a, i + 1) = substr(b, i + 2))
        FOR i IN range(length(a) + 1)])
    QUALIFY distance = min(distance) OVER (PARTITION BY group_name)
)
SELECT group_name, feed_rows, min(name) AS suggested_group, min(distance) AS distance,
       count(name) AS candidates
FROM strangers LEFT JOIN nearest USING (group_name)
GROUP BY ALL
