-- uses: extract_groups
SELECT id AS group_key, id AS group_id, name AS group_name, enrollment_year,
       2 * (2026 - enrollment_year) + 1 AS current_semester,
       DATE '2026-09-23' AS valid_from, NULL::DATE AS valid_to, true AS is_current
FROM (
    SELECT *, 2000 + try_cast(regexp_extract(name, '^[0-9][0-9]') AS INT) AS enrollment_year
    FROM extract_groups
)
