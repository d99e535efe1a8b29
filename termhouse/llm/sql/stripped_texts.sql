WITH numbered AS (
    SELECT doc_id, source, strlen(text) AS doc_size, unnest(string_split(text, chr(10))) AS content,
           generate_subscripts(string_split(text, chr(10)), 1) AS number
    FROM documents
), lines AS (
    SELECT *, trim(content, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS line FROM numbered
), widespread AS (
    SELECT line, min(doc_id) AS first_doc FROM lines WHERE line != ''
    GROUP BY line HAVING count(DISTINCT source) >= 5
), judged AS (
    SELECT doc_id, number, content,
           2 * sum(if(first_doc = doc_id, strlen(line), 0)) OVER (PARTITION BY doc_id) > doc_size
               AS is_original,
           first_doc IS NOT NULL AND NOT (is_original AND first_doc = doc_id) AS is_removed
    FROM lines LEFT JOIN widespread USING (line)
)
SELECT doc_id, count(*) FILTER (is_removed) AS n_lines_removed,
       coalesce(string_agg(content, chr(10) ORDER BY number) FILTER (NOT is_removed),
                left(any_value(content), 0)) AS text
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
