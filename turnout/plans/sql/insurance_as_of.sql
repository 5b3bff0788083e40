SELECT * FROM visit_insurance
