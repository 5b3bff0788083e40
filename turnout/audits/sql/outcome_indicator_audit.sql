SELECT
    appt_location_id,
    count(*) AS n_appointments,
    count(*) FILTER (outcome = 'unknown') AS n_unlabelled,
    count(*) FILTER (appt_kept + appt_can + appt_resch >= 2) AS n_contradictory,
    count(*) FILTER (
        NOT list_has_all(['Y', 'N', '1', '0'], [kept_text, rescheduled_text, cancel_text])
    ) AS n_odd_value
FROM visits
GROUP BY appt_location_id
