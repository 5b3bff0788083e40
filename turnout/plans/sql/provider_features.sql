SELECT * FROM visit_providers
