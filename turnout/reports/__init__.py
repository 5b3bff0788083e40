"""Attendance reports: factors associated with no-shows, and patient outreach lists."""
