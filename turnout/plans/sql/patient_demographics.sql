SELECT * FROM patient_codes
