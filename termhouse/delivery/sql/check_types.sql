-- uses: split_lines
WITH layouts (feed, kinds) AS (
    VALUES ('slots', ['int', 'time', 'time']),
           ('rooms', ['100', '20', '100', 'int', 'int', 'room type']),
           ('users', ['bigint', '100', 'boolean']),
           ('lessons', ['100', '100', 'lesson type', '100', '20', 'int', 'date']),
           ('actions', ['bigint', '50', '50', 'timestamp', 'json'])
), fields AS (
    SELECT line_id, feed, generate_subscripts(texts, 1)::INT AS field_no,
           unnest(texts) AS text, unnest(kinds) AS kind
    FROM split_lines JOIN layouts USING (feed)
    WHERE texts IS NOT NULL
)
SELECT line_id, feed, 0 AS field_no, 'shape' AS reason FROM split_lines WHERE texts IS NULL
UNION ALL
SELECT line_id, feed, field_no,
       CASE WHEN kind IN ('20', '50', '100') THEN 'length'
            WHEN kind LIKE '% type' THEN 'label'
            WHEN kind LIKE '%int' THEN 'integer'
            ELSE kind END
FROM fields
WHERE text IS NOT NULL AND NOT CASE kind
    WHEN 'int' THEN regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS INT) IS NOT NULL
    WHEN 'bigint' THEN regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS BIGINT) IS NOT NULL
    WHEN 'boolean' THEN
        lower(text) IN ('true', 'false', 't', 'f', 'yes', 'no', 'y', 'n', 'on', 'off', '1', '0')
    WHEN 'date' THEN
        regexp_full_match(text, '\d{4}-\d\d-\d\d')
        AND text >= '0001' AND try_cast(text AS DATE) IS NOT NULL
    WHEN 'time' THEN regexp_full_match(text, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    WHEN 'timestamp' THEN
        regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        AND text >= '0001' AND try_cast(text AS TIMESTAMP) IS NOT NULL
    WHEN 'json' THEN
        json_valid(text) AND NOT regexp_matches(
            regexp_replace(text, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
    WHEN 'lesson type' THEN text IN ('UNKNOWN', 'LECTURE', 'PRACTICE', 'SEMINAR', 'LAB', 'EXAM')
    WHEN 'room type' THEN
        text IN ('CLASSROOM', 'LECTURE_HALL', 'COMPUTER_LAB', 'LABORATORY',
                 'SEMINAR_ROOM', 'SPORTS_HALL', 'GYM', 'CONFERENCE_ROOM')
    ELSE length(text) <= try_cast(kind AS INT)
END
