WITH followers AS (
    SELECT
        appt_id, pat_id,
        lag(appt_at) OVER in_order AS tied_at,
        lag(appt_id) OVER in_order AS chosen_appt_id,
        lag(appt_no_show) OVER in_order AS chosen_no_show
    FROM visits
    WINDOW in_order AS (PARTITION BY pat_id ORDER BY appt_at, appt_id)
    QUALIFY tied_at::DATE < appt_day
)
SELECT
    followers.appt_id, followers.pat_id, tied_at, count(*) AS n_tied, chosen_appt_id,
    chosen_no_show, sum(appt_no_show)::BIGINT AS n_tied_no_shows
FROM followers JOIN visits tied ON tied.pat_id = followers.pat_id AND appt_at = tied_at
GROUP BY ALL
HAVING count(DISTINCT [appt_kept, appt_can, appt_resch, appt_no_show]) > 1
