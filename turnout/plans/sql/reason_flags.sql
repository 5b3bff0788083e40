SELECT * FROM visit_types
