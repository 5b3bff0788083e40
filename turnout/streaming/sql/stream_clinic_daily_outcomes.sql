SELECT
    appt_location_id, appt_day,
    count(*) FILTER (NOT late) AS n_appointments,
    count(*) FILTER (NOT late AND appt_kept = 1) AS n_kept,
    count(*) FILTER (NOT late AND appt_no_show = 1) AS n_no_show,
    count(*) FILTER (late) AS n_late
FROM (SELECT *, loaded_at > appt_at + INTERVAL 1 MONTH AS late FROM visits)
GROUP BY ALL
