WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY pat_id ORDER BY appt_at, appt_id) AS among_all,
        row_number() OVER (PARTITION BY pat_id, appt_no_show ORDER BY appt_at, appt_id)
            AS among_like,
        count(*) OVER (PARTITION BY pat_id) AS n_visits
    FROM visits
    WHERE pat_id IS NOT NULL
)
SELECT
    pat_id,
    arg_min(appt_id, among_all) AS first_appt_id,
    min(appt_day) AS first_day,
    max(appt_day) AS last_day,
    count(*) AS n_no_shows,
    bool_or(among_all = n_visits)::INT AS ongoing
FROM numbered
WHERE appt_no_show = 1
GROUP BY pat_id, among_all - among_like
HAVING n_no_shows >= 2
