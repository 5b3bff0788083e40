SELECT * FROM patient_incomes
