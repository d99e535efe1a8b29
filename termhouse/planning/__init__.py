"""Timetable planning: study group network analysis, scheduling and room reassignment."""
