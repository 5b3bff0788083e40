SELECT * FROM visit_calendar
