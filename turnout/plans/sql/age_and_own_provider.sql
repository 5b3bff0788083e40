SELECT * FROM visit_ages
