WITH bookings AS (
    SELECT appt_id, pat_id, least(booked_day, appt_day) AS as_of_day
    FROM visits WHERE pat_id IS NOT NULL
),
known AS (
    SELECT
        asked.pat_id, as_of_day,
        count(past.appt_id) AS n_prior,
        count(*) FILTER (past.appt_no_show = 1) AS n_no_show,
        avg(past.appt_no_show) AS no_show_rate,
        (as_of_day - max(past.appt_day))::INT AS days_since_last
    FROM (SELECT DISTINCT pat_id, as_of_day FROM bookings) asked
    LEFT JOIN live_visits past ON past.pat_id = asked.pat_id AND past.appt_day < as_of_day
    GROUP BY asked.pat_id, as_of_day
)
SELECT appt_id, as_of_day, n_prior, n_no_show, no_show_rate, days_since_last
FROM bookings JOIN known USING (pat_id, as_of_day)
