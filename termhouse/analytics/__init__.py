"""Analytics for user behaviour, group membership and timetable usage."""
