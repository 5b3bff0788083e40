SELECT * FROM (
    SELECT appt_kept, appt_can, appt_resch, appt_no_show, count(*) AS n_appointments
    FROM published_visits GROUP BY ALL
) NATURAL JOIN (
    SELECT appt_kept, appt_can, appt_resch, appt_no_show, count(*) AS n_rows
    FROM feature_rows GROUP BY ALL
)
