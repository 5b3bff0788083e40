SELECT
    pat_id, appt_id, appt_provider_id, appt_reason, appt_day AS appt_date,
    appt_kept, appt_can, appt_resch, appt_no_show
FROM published_visits
