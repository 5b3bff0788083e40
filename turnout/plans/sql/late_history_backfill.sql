WITH counted AS (
    SELECT
        appt_id,
        loaded_at < TIMESTAMP '2016-07-01' AS stored,
        count(*) FILTER (loaded_at < TIMESTAMP '2016-07-01') OVER earlier AS n_then,
        count(*) OVER earlier AS n_now
    FROM visits
    WHERE pat_id IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY pat_id ORDER BY appt_day
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT
    appt_id,
    if(stored, 'updated', 'inserted') AS change_kind,
    if(stored, n_then, NULL) AS old_previous_appointments,
    n_now AS previous_appointments
FROM counted
WHERE NOT stored OR n_then <> n_now
