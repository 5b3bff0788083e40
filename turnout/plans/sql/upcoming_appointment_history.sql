SELECT
    booking.appt_id, booking.pat_id,
    count(past.appt_id) AS n_prior,
    avg((past.outcome = 'kept')::INT) AS kept_rate,
    avg((past.outcome = 'no_show')::INT) AS no_show_rate,
    max(past.appt_day) AS last_day,
    arg_max(past.outcome, (past.appt_at, past.appt_id)) AS last_outcome
FROM live_visits booking
LEFT JOIN live_visits past ON past.pat_id = booking.pat_id AND past.appt_at < TIMESTAMP '2017-06-01'
WHERE booking.pat_id IS NOT NULL AND booking.appt_at >= TIMESTAMP '2017-07-01'
GROUP BY ALL
