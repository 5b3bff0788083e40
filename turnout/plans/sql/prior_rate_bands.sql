SELECT * FROM visit_rate_bands
