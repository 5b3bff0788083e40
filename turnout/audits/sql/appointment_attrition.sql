WITH fates AS (
    SELECT CASE
        WHEN row_number() OVER (PARTITION BY appt_id) > 1 THEN 'repeat'
        WHEN upper(rtrim(appt_delete_ind, ' ')) IS DISTINCT FROM 'N' THEN 'deleted'
        WHEN appt_date IS NULL THEN 'no_date'
        WHEN appt_date <= TIMESTAMP '2013-01-31' THEN 'before_window'
        WHEN appt_date >= TIMESTAMP '2017-01-31' THEN 'after_window'
        WHEN (appt_patient_id IN (SELECT pat_id FROM patients)) IS NOT TRUE THEN 'unknown_patient'
        WHEN appt_patient_id NOT IN (SELECT pat_id FROM live_patients) THEN 'deleted_patient'
        WHEN appt_reason IS NULL THEN 'no_reason'
        ELSE 'published'
    END AS fate
    FROM appointments
)
SELECT fate, count(*) AS n_rows FROM fates GROUP BY fate
