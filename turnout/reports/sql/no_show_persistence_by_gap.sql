WITH pairs AS (
    SELECT
        pat_id,
        later.appt_day - earlier.appt_day AS gap,
        1 + (gap > 1)::INT + (gap > 14)::INT + (gap > 365)::INT AS gap_band,
        earlier.appt_no_show AS earlier_no_show,
        later.appt_no_show AS later_no_show
    FROM visits earlier JOIN visits later USING (pat_id)
    WHERE gap > 0
),
per_patient AS (
    SELECT gap_band, earlier_no_show, count(*) AS n, sum(later_no_show) AS missed
    FROM pairs
    GROUP BY pat_id, gap_band, earlier_no_show
)
SELECT
    gap_band, earlier_no_show,
    sum(n)::BIGINT AS n_pairs,
    sum(missed) / sum(n) AS later_no_show_rate,
    count(*) AS n_patients,
    avg(missed / n) AS patient_mean_rate
FROM per_patient
GROUP BY ALL
