SELECT appt_month, insurance, count(*) AS n_appointments
FROM visits JOIN visit_insurance USING (appt_id)
GROUP BY ALL
