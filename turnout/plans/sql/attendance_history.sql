SELECT * FROM visit_history
