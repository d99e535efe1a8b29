-- uses: extract_subjects
SELECT id AS subject_key, id AS subject_id, name AS subject_name FROM extract_subjects
