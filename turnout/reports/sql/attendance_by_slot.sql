SELECT
    appt_location_id, weekday, time_of_day,
    count(*) AS n_appointments,
    sum(appt_kept)::BIGINT AS n_kept,
    sum(appt_no_show)::BIGINT AS n_no_show,
    avg(appt_no_show) AS no_show_rate
FROM (SELECT *, dayofweek(appt_at)::INT + 1 AS weekday FROM visits)
JOIN visit_calendar USING (appt_id)
WHERE appt_location_id IS NOT NULL
GROUP BY CUBE (appt_location_id, weekday, time_of_day)
HAVING n_appointments > 0
