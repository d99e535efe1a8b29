"""A PySpark data warehouse for university timetables and user activity."""
