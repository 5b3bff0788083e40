SELECT * FROM visit_distances
