SELECT
    insurance, pat_age,
    count(*) AS n_appointments,
    sum(appt_no_show)::BIGINT AS n_no_show,
    avg(appt_no_show) AS no_show_rate
FROM visits JOIN visit_insurance USING (appt_id) JOIN visit_ages USING (appt_id)
GROUP BY ALL
