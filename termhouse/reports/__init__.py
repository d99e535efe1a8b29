"""Build and publish the ten standard user and timetable reports."""
