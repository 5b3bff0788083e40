WITH circles AS (
    SELECT one.pat_id, other.pat_id AS member
    FROM active_links one JOIN active_links other USING (person_id)
    UNION
    SELECT pat_id, pat_id FROM visits
),
known AS (
    SELECT
        today.pat_id, today.appt_day,
        count(past.appt_id) AS n_prior,
        count(*) FILTER (past.appt_no_show = 1) AS n_no_show,
        count(*) FILTER (past.pat_id <> today.pat_id) AS n_from_others
    FROM (SELECT DISTINCT pat_id, appt_day FROM visits) today
    JOIN circles USING (pat_id)
    LEFT JOIN visits past ON past.pat_id = member AND past.appt_day < today.appt_day
    GROUP BY today.pat_id, today.appt_day
)
SELECT appt_id, n_prior, n_no_show, n_from_others
FROM visits JOIN known USING (pat_id, appt_day)
