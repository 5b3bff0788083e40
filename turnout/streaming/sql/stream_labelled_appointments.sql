SELECT
    appt_id, pat_id, appt_day AS appt_date, appt_reason,
    appt_kept, appt_can, appt_resch, appt_no_show
FROM visits
