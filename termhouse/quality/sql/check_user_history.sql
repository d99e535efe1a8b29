-- uses: apply_group_changes
WITH spans AS (SELECT *, coalesce(valid_to, DATE 'infinity') AS last_day FROM apply_group_changes)
SELECT tg_id, version_no, group_name, valid_from, valid_to,
       if(last_day < valid_from, 'inverted', 'overlap') AS problem
FROM spans AS own
WHERE last_day < valid_from OR EXISTS (
    FROM spans AS other
    WHERE other.tg_id = own.tg_id AND other.version_no <> own.version_no
      AND greatest(own.valid_from, other.valid_from) <= least(own.last_day, other.last_day))
