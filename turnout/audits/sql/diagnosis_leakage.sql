WITH flagged AS (
    SELECT condition_name, appt_day, min(noted_at) AS first_noted
    FROM visits JOIN evidence USING (pat_id)
    WHERE charted AND condition_name NOT IN ('tobacco', 'drug_dep')
    GROUP BY appt_id, appt_day, condition_name
)
SELECT
    condition_name,
    year(appt_day)::INT AS appt_year,
    count(*) AS n_flagged,
    count(*) FILTER (first_noted IS NULL) AS n_undated,
    count(*) FILTER (first_noted >= appt_day) AS n_leaked,
    n_leaked / n_flagged AS leaked_share
FROM flagged
GROUP BY condition_name, appt_year
