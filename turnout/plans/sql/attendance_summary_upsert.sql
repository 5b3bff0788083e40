SELECT
    pat_id,
    count(*) AS n_appointments,
    sum(appt_kept)::BIGINT AS n_kept,
    sum(appt_no_show)::BIGINT AS n_no_show,
    min(appt_day) AS first_day,
    max(appt_day) AS last_day
FROM visits
WHERE pat_id IS NOT NULL
GROUP BY pat_id
