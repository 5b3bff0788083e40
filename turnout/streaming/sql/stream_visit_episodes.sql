WITH days AS (SELECT DISTINCT pat_id, appt_day FROM visits WHERE pat_id IS NOT NULL),
openings AS (
    SELECT pat_id, appt_day AS first_day FROM days this
    WHERE NOT EXISTS (
        FROM days WHERE pat_id = this.pat_id AND this.appt_day - appt_day BETWEEN 1 AND 14
    )
)
SELECT
    visits.pat_id, first_day,
    max(appt_day) AS last_day,
    count(*) AS n_appointments,
    sum(appt_no_show)::BIGINT AS n_no_show
FROM visits ASOF JOIN openings ON openings.pat_id = visits.pat_id AND appt_day >= first_day
GROUP BY ALL
