WITH newest_first AS (
    SELECT *, row_number() OVER (PARTITION BY pat_id ORDER BY appt_at DESC, appt_id DESC) AS place
    FROM visits
    WHERE pat_id IS NOT NULL
)
SELECT
    pat_id,
    count(*) AS n_appointments,
    avg((outcome = 'no_show')::INT) AS no_show_rate,
    arg_min(appt_id, place) AS last_appt_id,
    arg_min(outcome, place) AS last_outcome,
    coalesce(min(place) FILTER (outcome <> 'no_show') - 1, count(*)) AS no_show_streak
FROM newest_first
GROUP BY pat_id
