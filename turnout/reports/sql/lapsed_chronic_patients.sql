WITH chronic AS (
    SELECT
        pat_id,
        bool_or(condition_name = 'diabetes')::INT AS diabetes,
        bool_or(condition_name = 'depression')::INT AS depression
    FROM evidence SEMI JOIN live_patients USING (pat_id)
    WHERE charted AND condition_name IN ('diabetes', 'depression')
    GROUP BY pat_id
),
attended AS (SELECT * FROM live_rows WHERE appt_kept = 1 AND appt_at < TIMESTAMP '2017-07-01'),
in_touch AS (
    SELECT pat_id FROM attended WHERE appt_at >= TIMESTAMP '2016-07-01'
    UNION
    SELECT pat_id FROM live_rows
    WHERE appt_at >= TIMESTAMP '2017-07-01' AND appt_can + appt_resch = 0
)
SELECT *, (SELECT max(appt_day) FROM attended WHERE pat_id = chronic.pat_id) AS last_kept_day
FROM chronic ANTI JOIN in_touch USING (pat_id)
