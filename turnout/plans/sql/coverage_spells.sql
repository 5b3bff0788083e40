-- A spell starts where no earlier period reaches, and ends where no period carries on.
WITH periods AS (
    SELECT pat_id, policy_start_dt AS starts, coalesce(policy_end_dt, 'infinity') AS ends
    FROM insured_periods
    WHERE pat_id IS NOT NULL AND starts < ends
),
openings AS (
    SELECT DISTINCT pat_id, starts FROM periods this
    WHERE NOT EXISTS (
        FROM periods WHERE pat_id = this.pat_id AND starts < this.starts AND ends >= this.starts
    )
),
closings AS (
    SELECT DISTINCT pat_id, ends FROM periods this
    WHERE NOT EXISTS (
        FROM periods WHERE pat_id = this.pat_id AND starts <= this.ends AND ends > this.ends
    )
)
SELECT
    pat_id AS patient_id,
    starts AS spell_start,
    nullif(min(ends) FILTER (ends > starts), 'infinity') AS spell_end,
    (starts::DATE - (max(ends) FILTER (ends < starts))::DATE)::INT AS gap_days
FROM openings JOIN closings USING (pat_id)
GROUP BY pat_id, starts
