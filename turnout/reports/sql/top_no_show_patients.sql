WITH absentees AS (
    SELECT
        appt_location_id, pat_id,
        count(*) AS n_appointments,
        sum(appt_no_show)::BIGINT AS n_no_show,
        max(appt_day) FILTER (appt_no_show = 1) AS last_no_show_day
    FROM visits SEMI JOIN live_patients USING (pat_id)
    WHERE appt_location_id IS NOT NULL
    GROUP BY appt_location_id, pat_id
    HAVING n_no_show > 0
)
SELECT
    appt_location_id,
    (row_number() OVER worst_first)::INT AS place,
    pat_id, n_appointments, n_no_show, last_no_show_day
FROM absentees
WINDOW worst_first AS (
    PARTITION BY appt_location_id ORDER BY n_no_show DESC, n_appointments, pat_id
)
QUALIFY place <= 20
