SELECT
    pat_id, appt_id, appt_provider_id, appt_location_id,
    appt_kept, appt_can, appt_resch, appt_no_show, appt_reason, appt_day AS appt_date,
    row_number() OVER (PARTITION BY pat_id ORDER BY appt_at DESC, appt_id DESC) AS rownum
FROM study_rows
