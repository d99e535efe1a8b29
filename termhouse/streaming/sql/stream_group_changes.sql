-- uses: apply_group_changes
SELECT * FROM apply_group_changes
