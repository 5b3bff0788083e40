SELECT
    lower(rtrim(appt_reason, ' ')) AS reason,
    count(*) AS n_appointments,
    avg(appt_no_show) AS no_show_rate,
    rank() OVER (ORDER BY n_appointments DESC) AS count_rank
FROM visits SEMI JOIN live_patients USING (pat_id)
GROUP BY reason
