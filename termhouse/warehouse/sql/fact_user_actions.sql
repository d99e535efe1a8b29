-- uses: activity_by_delivery
SELECT * EXCLUDE (is_backlog) FROM activity_by_delivery WHERE NOT is_backlog
