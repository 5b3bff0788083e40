WITH neighbours AS (
    SELECT lag(outcome) OVER in_order AS previous_outcome, outcome
    FROM visits
    WHERE pat_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY pat_id ORDER BY appt_at, appt_id)
    QUALIFY lag(appt_day) OVER in_order < appt_day
)
SELECT
    previous_outcome, outcome,
    count(*) AS n_transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY previous_outcome) AS share
FROM neighbours
GROUP BY previous_outcome, outcome
