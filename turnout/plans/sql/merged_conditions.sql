SELECT * FROM patient_conditions
