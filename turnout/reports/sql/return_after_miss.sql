WITH misses AS (
    SELECT * FROM visits
    WHERE pat_id IS NOT NULL AND outcome IN ('no_show', 'cancelled', 'rescheduled')
),
returns AS (
    SELECT
        missed.pat_id, missed.appt_day,
        arg_min(later.appt_id, (later.appt_at, later.appt_id)) AS next_appt_id
    FROM (SELECT DISTINCT pat_id, appt_day FROM misses) missed
    JOIN live_visits later USING (pat_id)
    WHERE later.outcome = 'kept' AND later.appt_day > missed.appt_day
    GROUP BY ALL
)
SELECT
    misses.appt_id, misses.outcome, next_appt_id,
    (back.appt_day - misses.appt_day)::INT AS days_to_return,
    if(next_appt_id IS NULL, NULL, if(back.appt_provider_id = misses.appt_provider_id, 1, 0))
        AS same_provider
FROM misses
LEFT JOIN returns USING (pat_id, appt_day)
LEFT JOIN live_visits back ON back.appt_id = next_appt_id
